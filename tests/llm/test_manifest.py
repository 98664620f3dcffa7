"""The manifest against a plain Merkle tree, on small invented rows."""

import hashlib

import pytest
from pyspark.sql import functions as F

from clickpath.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, root string, place long"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[1], row[2], row[3], text)))


def tree(nodes):
    """(top, proof of each node as a list of its siblings' (left, right)) by hashing level by level."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i:i + 16] for i in range(0, len(nodes), 16)]
        for i, node in enumerate(at):
            run = runs[node // 16]
            proofs[i].append(("".join(run[:node % 16]), "".join(run[node % 16 + 1:])))
            at[i] = node // 16
        nodes = [digest(*run) for run in runs]
    return nodes[0], proofs


def expected(rows, received):
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        ordered = sorted(groups[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
        trees[name] = (ordered, *tree([leaf(r, r[4]) for r in ordered]))
    root, above = tree([trees[n][1] for n in names])
    out = []
    for name, upper in zip(names, above):
        ordered, subroot, proofs = trees[name]
        for row, proof in zip(ordered, proofs):
            folded = leaf(row, received(row[4]))
            for left, right in proof + upper:
                folded = digest(left, folded, right)
            siblings = digest(*(left + right for left, right in proof + upper))
            out.append((row[0], leaf(row, row[4]), subroot, root, siblings, folded, folded == root))
    return out


def rows_of(sizes):
    """Invented rows: sources of given sizes, nulls and odd texts among them."""
    texts = ["Lake", None, "", "Ünder Öl", "low", "x" * 70_000]
    return [(None if i == 3 else 7 * i % 1009, source, [None, "en"][i % 2], i if i % 5 else None, texts[i % 6], "other", -i)
            for source, size in sizes.items() for i in range(size)]


@pytest.mark.parametrize("sizes", [
    {"a": 600, None: 17, "": 16, "é": 1, "z": 33},
    {str(i): 1 + i % 3 for i in range(40)},
    {"only": 300},
    {"only": 1},
    {"a": 1, "b": 1},
], ids=["uneven", "many sources", "one source", "one row", "two rows"])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes):
    rows = rows_of(sizes)
    docs = spark.createDataFrame(rows, SCHEMA)
    got = manifest.check_received(docs, F.when(F.col("text") == "Lake", "lake").otherwise(F.col("text")))
    want = expected(rows, lambda t: "lake" if t == "Lake" else t)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, want))
    assert not all(verified for *_, verified in want)


def test_repeated_rows_have_a_proof_each(spark):
    rows = [(1, "a", "en", 1, "t", "", 0)] * 3 + [(1, "a", "en", 1, "other", "", 0)]
    got = manifest.check_received(spark.createDataFrame(rows, SCHEMA), F.col("text"))
    assert sorted(map(tuple, got.collect())) == sorted(expected(rows, lambda t: t))


def test_an_empty_table_gives_no_rows(spark):
    assert manifest.check_received(spark.createDataFrame([], SCHEMA), F.col("text")).count() == 0
