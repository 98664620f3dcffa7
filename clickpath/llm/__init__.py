"""Operations for preparing text corpora for language-model training.

Every operator takes a DataFrame of documents and returns a DataFrame. Column
names are parameters, and columns an operator does not use never collide with
the ones it adds: it selects what it needs first.
"""
