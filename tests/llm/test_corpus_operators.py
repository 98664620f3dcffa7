"""Corpus operators against brute-force versions, on small invented texts with odd rows."""

import hashlib
import os
import random
import re
import tracemalloc
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clickpath.llm import (edit_join, exact_dedup, fingerprints, jaccard_join, mixing, packing, pii, quality,
                           suffix_dedup, toxicity)
from clickpath.llm.components import connected_components

SCHEMA = "doc_id long, text string, lang string, source string, keep string, id long"


def words(rng, n):
    return " ".join(rng.choice(["river", "stone", "cloud", "a", "of", "Zürich", "tree", "lamp"]) + rng.choice(["", "", "s", "."]) for _ in range(n))


def invented():
    """Texts made up for the tests: copies, near copies, shared passages, null, empty, blank and long ones."""
    rng = random.Random(4)
    base = [words(rng, n) for n in (3, 12, 40, 90, 150, 2500)]
    near = [base[4] + " and more", base[4].replace("river", "brook", 1), base[3].upper()]
    passage = words(rng, 110)
    shared = [words(rng, 30) + passage + words(rng, 20) for _ in range(3)]
    texts = [*base, *near, *shared, base[3], base[3], None, "", " \n ", "one", "ab " * 400]
    return [(i, t, "en", [None, "a", "b"][i % 3], "other", -i) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(invented(), SCHEMA).coalesce(2).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, empty):
    groups = defaultdict(list)
    lower = lambda t: (t or "").encode().lower()
    for i, t, *_ in invented():
        groups[lower(t)].append(i)
    got = exact_dedup.mark_copies(docs.union(docs.filter("doc_id = 0"))).collect()
    for r in got:
        text = lower(invented()[r.doc_id][1])
        twice = 0 in groups[text]
        assert (r.keep_id, r.group_size) == (max(groups[text]), len(groups[text]) + twice)
        assert r.kept == (r.doc_id == r.keep_id) and r.text_sha256 == hashlib.sha256(text).hexdigest()
    assert len(got) == len(invented()) + 1
    assert exact_dedup.mark_copies(empty).count() == 0
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and kept.count() == len(groups)


def components(ids, linked):
    """Smallest id that links lead to, for every id."""
    least = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            if least[a] != least[b]:
                least[a] = least[b] = min(least[a], least[b])
                changed = True
    return least


def test_similar_documents(docs, empty):
    sets = {}
    for i, t, *_ in invented():
        w = (t or "").encode().lower().split()
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    near = lambda a, b: a and b and 100 * len(a & b) >= 90 * len(a | b)
    want = components(sets, [(a, b) for a in sets for b in sets if a < b and near(sets[a], sets[b])])
    got = {r.doc_id: r for r in jaccard_join.link_documents(docs, words=3, percent=90).collect()}
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(sets[i]), want[i]) for i in sets}
    assert len(set(want.values())) < len(want) - 3
    assert jaccard_join.link_documents(empty).count() == 0


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_signature(percent):
    rng, sign = np.random.default_rng(1), jaccard_join.PartEnum(percent)
    for size in [*range(1, 60), 150, 700]:
        one = np.unique(rng.integers(0, 1 << 62, size, dtype=np.uint64))
        for _ in range(5):
            removed = rng.integers(0, size * (100 - percent) // 100 + 1)
            added = int((100 * (size - removed) / percent) - size)
            two = np.unique(np.concatenate((rng.permutation(one)[removed:], rng.integers(0, 1 << 62, max(added, 0), dtype=np.uint64))))
            shared = len(np.intersect1d(one, two))
            if 100 * shared >= percent * (len(one) + len(two) - shared) > 0:
                assert len(np.intersect1d(sign(one), sign(two))), (size, removed, added)


def test_all_links_among_edited_copies(spark, monkeypatch):
    """Copies of one text with different edits share signatures, and only some of them are similar."""
    monkeypatch.setattr("clickpath.llm.components.BLOCK", 4)
    draw, base = random.Random(5), [f"w{i}" for i in range(120)]
    texts = []
    for _ in range(60):
        words = list(base)
        for place in draw.sample(range(120), draw.randint(2, 5)):
            words[place] = f"x{draw.randrange(10**6)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 3]) for i in range(len(w) - 2)} for w in map(str.split, texts)]
    name = list(range(60))
    for a in range(60):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                low, high = sorted((name[a], name[b]))
                name = [low if n == high else n for n in name]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in jaccard_join.link_documents(rows, words=3, percent=85).collect()}
    assert got == dict(enumerate(name))
    assert 1 < len(set(name)) < 60


def test_components_of_a_long_chain(spark):
    edges = spark.range(40).selectExpr("id + 1 as a", "id as b").union(spark.sql("select 90L, 91L union all select 7L, null"))
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {**{i: 0 for i in range(41)}, 90: 90, 91: 90}


def test_repeated_passages(docs, empty):
    texts = {i: (t or "").encode() for i, t, *_ in invented()}
    seen = Counter(t[k : k + 400] for t in texts.values() for k in range(len(t) - 399))
    got = {r.id: r for r in suffix_dedup.remove_repeats(docs).collect()}
    for i, t in texts.items():
        gone = np.zeros(len(t), bool)
        for k in range(len(t) - 399):
            gone[k : k + 400] |= seen[t[k : k + 400]] > 1
        if gone.any():
            assert (bytes(got[i].kept), got[i].n_removed) == (np.frombuffer(t, np.uint8)[~gone].tobytes(), gone.sum())
        else:
            assert i not in got
    assert got and suffix_dedup.remove_repeats(empty).count() == 0


def test_suffixes_are_sorted():
    rng = random.Random(2)
    for _ in range(100):
        raw = bytes(rng.choice(b"ab\0c") for _ in range(rng.randint(1, 50)))
        order = suffix_dedup.two_stage_suffix_array(np.frombuffer(raw, np.uint8), 60).tolist()
        assert order == sorted(range(len(raw)), key=lambda i: raw[i:])


def test_packing_is_a_round_trip(docs, empty):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    got = packing.pack(docs).toPandas()
    for i, t, *_ in invented():
        ids = np.array([*tokenizer.encode(t or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for piece in got[got.doc_id == i].sort_values("start").itertuples():
            assert piece.start == at and piece.doc_tokens == len(ids)
            at += piece.length
            assert zlib.crc32(ids[piece.start : at].tobytes()) == piece.ids_crc32
        assert at == len(ids)
    for _, sequence in got.sort_values("offset").groupby("sequence_id"):
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all() and sequence.length.sum() <= 1024
    assert packing.pack(empty).count() == 0


def test_cuts_cost_least():
    rng = np.random.default_rng(3)
    for _ in range(30):
        spots = np.unique(np.concatenate(([0], np.cumsum(rng.integers(1, 8, 9)))))
        prices = rng.integers(0, 4, len(spots)).astype(float)
        best = {0: 0.0}
        for j in range(1, len(spots)):
            waste = lambda w: 0 if j == len(spots) - 1 and w.bit_count() == 1 else 16 - w
            best[j] = prices[j] + min(best[i] + waste(int(spots[j] - spots[i])) for i in range(j) if spots[j] - spots[i] <= 16)
        cuts = packing.choose_cuts(spots, prices, 16)
        price = dict(zip(spots.tolist(), prices))
        cost = sum(price[b] + (0 if b == spots[-1] and (b - a).bit_count() == 1 else 16 - b + a) for a, b in zip(cuts, cuts[1:]))
        assert cost == best[len(spots) - 1]


def test_mixture_meets_its_targets(docs, empty):
    documents, pieces = mixing.mix_sources(docs, block=16)
    rows, parts = documents.toPandas(), pieces.toPandas()
    sizes = {i: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t, *_ in invented()}
    assert rows.set_index("id")["size"].to_dict() == sizes
    taken = parts.groupby("id").length.sum()
    for _, group in rows.groupby("source", dropna=False):
        got = taken.reindex(group["id"]).fillna(0)
        assert abs(got.sum() - group.target.iloc[0]) <= 1 and (got.values <= 3 * group["size"].values).all()
    assert abs(rows.groupby("source", dropna=False).target.first().sum() - sum(sizes.values())) < 1e-6
    assert mixing.mix_sources(empty)[1].count() == 0


def test_identifiers(spark, docs):
    # Identifiers made up for the test.
    texts = ["write to x.y@mail.example.com. or 10.0.0.255 and 10.0.0.256", "card 4111 1111-1111 1111, call +1 (555) 010-9999", None]
    texts += [f"My badge is {n}@mail.example.com thanks" for n in "abcdefghij"] + ["my badge is ZX-4455667 thanks"]
    got = pii.find_identifiers(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("id").collect()
    spans = lambda r: [(s.kind, texts[r.id][s.start : s.end]) for s in r.spans]
    assert spans(got[0]) == [(0, "x.y@mail.example.com"), (1, "10.0.0.255")]
    assert spans(got[1]) == [(2, "4111 1111-1111 1111"), (3, "+1 (555) 010-9999")]
    assert got[2].spans == [] and [texts[-1][s.start : s.end] for s in got[-1].more] == ["ZX-4455667"]


def test_identifiers_of_any_form(spark):
    # Identifiers made up for the test.
    texts = [f"You can reach me at {n}@mail.example.com today" for n in "abcdefghijklmnopqrst"]
    texts += ["just reach me at 555 123 4567 tomorrow", "or reach me at jane(at)mail.example, please", "reach me at (555) 010-9999."]
    texts += [f"we meet at {w} with 12 others" for w in ("noon", "home", "555 123")]
    texts += [f"p{k} q{k} {w}" for k in range(40) for w in (f"{k}@mail.example.com", "the", "river", "stone")] + ["reach me at the river"]
    got = pii.find_identifiers(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r.id: [texts[r.id][s.start : s.end] for s in r.more] for r in got if r.more} == {
        20: ["555 123 4567"], 21: ["jane(at)mail.example"], 22: ["(555) 010-9999"]}


def test_fingerprints_follow_edits(docs, empty):
    rows = fingerprints.add_fingerprints(docs.select("doc_id", "text"), print="text").toPandas().set_index("doc_id").print
    like = lambda a, b: np.mean([x == y for x, y in zip(rows[a], rows[b])])
    assert rows[3] == rows[12] == rows[13] and rows[14] == rows[15]
    assert like(4, 6) > 0.8 > 0.4 > like(4, 3)
    assert fingerprints.add_fingerprints(empty, print="text").count() == 0


def test_walks_take_few_bytes_a_character():
    """Walks over six million characters hold a part of them at a time, and few bytes for each."""
    texts = pa.array([bytes([97 + i % 26]) * 4000 for i in range(1500)], pa.binary())
    walker = fingerprints.Walker()
    walker(fingerprints.Lanes.of(["a"]))
    tracemalloc.start()
    try:
        prints = [p for part in fingerprints.decoded(texts) for p in walker(fingerprints.Lanes.of(part))]
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(prints) == 1500 and prints[:26] == prints[-44:-18]
    assert peak < 24_000_000


def test_walks_side_by_side():
    """Several walks at once write down no more than single ones, and each text keeps its own characters whatever it is walked with."""
    texts = pa.array([bytes([97 + i % 26]) * (4000 if i % 3 else 40) for i in range(1500)] + [None, b""], pa.binary())
    order = fingerprints.by_length(texts)
    assert order[:2].tolist() == [1500, 1501] and sorted(order) == list(range(1502))
    walker = fingerprints.Walker(6, 40)
    part = next(fingerprints.decoded(texts, order))
    lanes = fingerprints.Lanes.of(part)
    tracemalloc.start()
    try:
        chars = walker.characters(lanes)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert chars.shape == (len(part), 6, 40) and peak < 2 * lanes.sizes.sum()
    for i in (0, 1, 2, 600, len(part) - 1):
        assert (walker.characters(fingerprints.Lanes.of([part[i]]))[0] == chars[i]).all()
    mixed = walker.characters(fingerprints.Lanes.of(["The quick brown fox jumps over the lazy dog. " * 9]))[0]
    assert len({walk.tobytes() for walk in mixed}) == 6


def test_fingerprints_keep_their_rows(spark):
    """Texts of mixed length, null and empty ones too, get the fingerprint that each has alone."""
    texts = ["long " * 9000, None, "a", "b" * 300, "", "a", "Zürich " * 50]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    walker = fingerprints.Walker()
    got = {r.doc_id: r.print for r in fingerprints.add_fingerprints(rows, print="text").collect()}
    assert got == {i: walker(fingerprints.Lanes.of([t or ""]))[0] for i, t in enumerate(texts)}


def edits_between(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_few_edits_are_told_from_many():
    draw = random.Random(7)
    for _ in range(300):
        a, b = ("".join(draw.choice("abc") for _ in range(draw.randrange(20))) for _ in range(2))
        b = draw.choice([b, a[:9] + b[:2] + a[draw.randrange(9, 14) :]])
        assert [edit_join.within(a, b, most) for most in range(9)] == [edits_between(a, b) <= most for most in range(9)]


def test_edits_in_long_texts():
    """Long equal runs, whole words replaced, and insertions that shift the rest, at the limit and one below it."""
    draw = random.Random(9)
    base = "".join(draw.choice("abcdefghij klmnop") for _ in range(3000))
    for text, edits in ((base, 0), (base + "##", 2), ("##" + base[:-3], 5), (base[:900] + "######" + base[906:2000] + "#" + base[2000:], 7),
                        ("".join("#" if i % 100 == 7 else c for i, c in enumerate(base)), 30)):
        assert edit_join.within(base, text, edits) and edit_join.within(text, base, edits)
        assert not edits or not (edit_join.within(base, text, edits - 1) or edit_join.within(text, base, edits - 1))
    assert edit_join.agreeing("ab" * 500, 2, "ab" * 300 + "c", 0) == 600 and edit_join.agreeing("a", 1, "b", 0) == 0


def test_documents_few_edits_apart(spark, docs, empty):
    """Texts made up for the test: copies of one with one more edit each, so that the ends are only linked through others."""
    draw = random.Random(8)
    base = "".join(draw.choice("abcdefghij klmnop") for _ in range(600))
    chain = [base[:50] + "".join("#" if i < 4 * k else c for i, c in enumerate(base[50:])) for k in range(5)]
    texts = [*chain, chain[2], base[:300] + base[330:], "".join(draw.sample(base, 600)), None, ""]
    rows = spark.createDataFrame([(i + 3, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.class_id for r in edit_join.similar_documents(rows).collect()}
    assert got == {**dict.fromkeys(range(3, 9), 3), 9: 9, 10: 10, 11: 11, 12: 11}
    assert edit_join.similar_documents(docs).count() == len(invented())
    assert edit_join.similar_documents(empty).count() == 0


@pytest.fixture(scope="module")
def graded(spark):
    """Invented texts: the more marked words, the higher the grade."""
    rng = random.Random(5)
    rows = [(i, words(rng, 30) + " grim" * (i % 4 > 0) + " vile" * (i % 4 > 1) + " foul" * (i % 4 > 2), i % 4) for i in range(800)]
    return spark.createDataFrame([*rows, (800, None, None), (801, "", 0)], "id long, text string, label int").withColumn("text", F.col("text").cast("binary"))


def test_severity_of_unseen_texts(graded, spark):
    texts, labels = graded.select("id", "text"), graded.select("id", "label")
    model = toxicity.train_severity(texts, labels.filter("id < 600"))
    assert len(model[1]) == 3 and (np.diff(model[1]) >= 0).all()
    got = toxicity.score_severity(texts, model).join(labels, "id").filter("id >= 600").toPandas()
    assert (got.grade == got.label)[:200].mean() > 0.9
    assert got.dropna().groupby("label").severity.mean().is_monotonic_increasing
    nothing = toxicity.train_severity(texts, labels.limit(0))
    assert {r.severity for r in toxicity.score_severity(texts.limit(3), nothing).collect()} == {0.0}


def test_quality_of_unseen_texts(graded):
    texts = graded.select("id", "text")
    labels = graded.selectExpr("id", "int(label < 2) as label")
    model = quality.train_quality(texts, labels.filter("id < 600"))
    got = quality.score_quality(texts, model).join(labels, "id").filter("id between 600 and 799").toPandas()
    assert ((got.score >= 0.5) == got.label).mean() > 0.9
    assert quality.score_quality(texts, model).count() == 802
