"""Distances and marking terms against a plain count, on small invented texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from clickpath.llm import divergence

SCHEMA = "doc_id long, text string, lang string, source string, term string, count int"


def expected(rows, min_docs, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang in docs:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        sources = [s for l, s in counts if l == lang]
        whole = sum((counts[lang, s] for s in sources), Counter())

        def chances(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 1_000_000_000 * (count[t] + 5) // total for t in kept}

        q = chances(whole)
        for source in sources:
            p = chances(counts[lang, source])
            pairs = []
            for other in set(sources) - {source}:
                r = chances(counts[lang, other])
                pairs.append((-sum(abs(p[t] - r[t]) for t in kept), other))
            said = [(q[t] - p[t], t) for t in kept if counts[lang, source][t] and p[t] > q[t]]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(said, key=lambda x: (x[0], x[1].encode()))[:top])):
                out += [(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)]
    return out


def invented():
    rng = random.Random(3)
    names = ["Wald", "wald", "Öl", "öl", "it's", "x-ray", "tree", "TREE", "日本", "a1b", " ", "stone", *(f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(90))]
    rows = []
    for i in range(400):
        lang, source = rng.choice(["en", "en", "de", None, "rare"]), rng.choice([None, "", "a", "b", "é", "hot", "hot"])
        words = rng.choices(names, weights=[1 + (k * (len(source or "") + 3)) % 7 for k in range(len(names))], k=rng.randrange(30))
        rows.append((i, " ".join(words), lang if i % 100 else "only" + str(i), source, "other", 1))
    return rows + [(900, None, "en", "silent", "", 0), (901, "", "en", "silent", "", 0), (902, "1 2 .", "mute", "a", "", 0), (903, None, "mute", "b", "", 0),
                   (904, "tree " * 40_000 + "x" * 300_000, "en", "a", "", 0)] + rows[:5]


@pytest.mark.parametrize("leaves", [4096, 8], ids=["one range", "many ranges"])
def test_equals_a_plain_count(spark, leaves):
    rows = invented()
    got = divergence.diverging_sources(spark.createDataFrame(rows, SCHEMA).repartition(3), min_docs=4, top_terms=7, leaves=leaves)
    assert sorted(map(tuple, got.collect())) == sorted(expected(rows, 4, 7))


def test_an_empty_table_gives_no_rows(spark):
    assert divergence.diverging_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_shared_subtrees_price_as_plain_sums():
    rng = np.random.default_rng(5)
    counts = rng.integers(0, 3, (6, 64)) * (rng.random((6, 64)) < 0.2)
    counts[:, 50:] = -1
    values, levels, roots = divergence.share_subtrees(counts)
    assert len(levels[0][0]) < 6 * 32 / 4
    totals = [17, 40, 33, 21, 18, 999]
    prices = [divergence._probabilities(values, t) for t in totals]
    for a in range(6):
        for b in range(6):
            plain = np.abs(divergence._probabilities(counts[a], totals[a]) - divergence._probabilities(counts[b], totals[b])).sum()
            assert divergence.compare_trees(roots[a], roots[b], prices[a], prices[b], levels) == plain


def test_probabilities_are_exact_for_huge_counts():
    counts = np.array([0, 3, 10**14, 9 * 10**14 - 7])
    total = 9 * 10**14 + 13
    assert divergence._probabilities(counts, total).tolist() == [1 + 10**9 * (int(c) + 5) // total for c in counts]


def test_counts_written_early_add_up(monkeypatch):
    texts = [("en", "ab"[i % 2], row[1].encode()) for i, row in enumerate(invented()) if row[1]]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*texts)], ["lang", "source", "text"])

    def sums():
        total, parts = Counter(), list(divergence._count_batches(iter([batch])))
        for part in parts:
            for row in part.to_pylist():
                total[row["source"], row["term"], "count"] += row["count"]
                total[row["source"], row["term"], "docs"] += row["docs"]
        return total, len(parts)

    whole, parts = sums()
    monkeypatch.setattr(divergence, "PIECE_BYTES", 1000)
    monkeypatch.setattr(divergence, "HELD_TERMS", 50)
    pieces, more = sums()
    assert pieces == whole and more > parts
