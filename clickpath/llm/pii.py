"""Find personal identifiers: fixed patterns first, then contexts learnt from them.

Emails, addresses, card and phone numbers found by rule are seeds. The words
before a seed are a lexical pattern; patterns and the identifiers they precede
form a graph over the whole corpus. Whatever else follows a pattern of seeds is a
candidate, in any form. Confidence flows from seeds to patterns and on to
identifiers no rule knows, which are reported where it is high.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "context")
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\x00-\x20]+")
DIGIT = re.compile(r"[0-9]")
WORDS_BEFORE = re.compile(r"([^\x00-\x20]+)[\x00-\x20]+([^\x00-\x20]+)[\x00-\x20]+$")
EDGES = "\"'()[]{}<>.,;:!?*#%$&="
STOPS = ".,;:!?"
LONGEST_RUN = 9  # an account number of 34 characters, printed in fours
MAP_BITS, PAGE_BITS = 1 << 25, 1 << 15
SPAN = "array<struct<kind:int,start:int,end:int>>"
FOUND = f"id long, spans {SPAN}, seeds array<struct<pattern:string,code:string>>"


def passes_luhn(digits: str) -> bool:
    """The check digit rule of card numbers."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) by kind and start, in code points; per kind leftmost first, without overlaps.

    A match that fails its check is skipped as a whole.
    """
    out, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at)):
            done = m.end()
            out.append((0, start, done))
        at = text.find("@", max(at + 1, done))
    out += [(1, *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            out.append((2, *m.span()))
    out += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15] if "+" in text else []
    return out


def seeds(text: str, spans: list[tuple[int, int, int]]) -> list[dict]:
    """Identifiers found by rule, with the two words before them as their pattern."""
    before = [(WORDS_BEFORE.search(text[max(0, a - 200) : a]), text[a:b]) for _, a, b in spans]
    return [{"pattern": f"{m[1]} {m[2]}".lower(), "code": code} for m, code in before if m]


def candidates(text: str, known: bytes) -> list[tuple[str, str, int, int]]:
    """(pattern, code, start, end) of what may be an identifier that no rule finds.

    That is what follows a pattern marked in the bit map `known`, and any word
    with six digits, as it may link further patterns. A word with a digit goes
    on over the next words with digits, up to a stop.
    """
    low = WORD.findall(text.lower())
    places = []
    for i in range(2, len(low)):
        at = zlib.crc32(f"{low[i - 2]} {low[i - 1]}".encode()) % MAP_BITS
        if known[at >> 3] >> (at & 7) & 1 or not low[i].isalpha() and len(DIGIT.findall(low[i])) >= 6:
            places.append(i)
    if not places:
        return []
    words, spans, out, done = [m.span() for m in WORD.finditer(text)], base_spans(text), [], 0
    ruled = lambda start, end: any(a < end and start < b for _, a, b in spans)
    for i in places:
        if i < done or ruled(*words[i]):
            continue
        last = i
        while (last + 1 < min(len(words), i + LONGEST_RUN) and DIGIT.search(low[last]) and DIGIT.search(low[last + 1])
               and low[last][-1] not in STOPS and not ruled(*words[last + 1])):
            last += 1
        start, end = words[i][0], words[last][1]
        run = text[start:end]
        start, end = start + len(run) - len(run.lstrip(EDGES)), end - len(run) + len(run.rstrip(EDGES))
        if start < end:
            start -= run[0] == "(" and text[start - 1] == "(" and ")" in text[start:end]
            out.append((f"{low[i - 2]} {low[i - 1]}", text[start:end], start, end))
            done = last + 1
    return out


def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    span = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
    seed = pa.list_(pa.struct([("pattern", pa.string()), ("code", pa.string())]))
    for batch in batches:
        spans, found = [], []
        for value in batch["text"]:
            text = (value.as_py() or b"").decode("utf-8", "replace")
            own = base_spans(text)
            spans.append([dict(zip(("kind", "start", "end"), s)) for s in own])
            found.append(seeds(text, own))
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(spans, span), pa.array(found, seed)], ["id", "spans", "seeds"])


def _bit_map(patterns: DataFrame) -> bytes:
    """A map of fixed size with the bit of every pattern's checksum set."""
    bit = F.crc32(F.col("pattern").cast("binary")) % MAP_BITS
    pages = (patterns.select(F.floor(bit / PAGE_BITS).alias("page"), (bit % PAGE_BITS).alias("bit"))
             .groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits")))
    out = bytearray(MAP_BITS // 8)
    for page in pages.collect():
        out[page["page"] * PAGE_BITS // 8 : (page["page"] + 1) * PAGE_BITS // 8] = page["bits"]
    return bytes(out)


def _candidates(texts: DataFrame, known: bytes) -> DataFrame:
    """(id, pattern, code, start, end) of all candidates in texts (id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("id", pa.int64()), ("pattern", pa.string()), ("code", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        for batch in batches:
            rows = [(i.as_py(), *c) for i, value in zip(batch["id"], batch["text"]) for c in candidates((value.as_py() or b"").decode("utf-8", "replace"), known)]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], field.type) for k, field in enumerate(schema)], schema=schema)

    return texts.mapInArrow(run, "id long, pattern string, code string, start int, end int")


def confident_codes(links: DataFrame, rounds: int = 3, support: int = 3, least: float = 0.8) -> DataFrame:
    """Identifiers that confident patterns precede, from links (pattern, code, seed), one row each.

    A pattern is as confident as its identifiers are on average, with one
    unknown added, and counts from `support` identifiers up. The odds of an
    identifier are those of its patterns multiplied, so a common word that
    follows many patterns of few seeds is none. Patterns without seeds never
    count against it, and odds below even are no trust. Seeds stay certain.
    """
    known = links.select("pattern", "code", "seed", F.col("seed").cast("double").alias("trust"))
    for _ in range(rounds):
        patterns = (known.groupBy("pattern").agg(F.sum("trust").alias("trust"), F.count("*").alias("n"), F.max("seed").alias("seeded"))
                    .filter(F.col("n") >= support).select("pattern", "seeded", F.least(F.greatest(F.col("trust") / (F.col("n") + 1), F.lit(0.001)), F.lit(0.999)).alias("trust")))
        odds = F.log(F.col("trust") / (1 - F.col("trust")))
        trust = (links.join(patterns, "pattern").groupBy("code").agg(F.sum(F.when(F.col("seeded"), odds).otherwise(F.greatest(odds, F.lit(0.0)))).alias("odds"))
                 .select("code", F.when(F.col("odds") > 0, 1 / (1 + F.exp(-F.col("odds")))).otherwise(0.0).alias("trust")))
        known = links.join(trust, "code", "left").select(
            "pattern", "code", "seed", F.when(F.col("seed"), 1.0).otherwise(F.coalesce("trust", F.lit(0.0))).alias("trust"))
    return known.filter(~F.col("seed") & (F.col("trust") >= least)).select("code").distinct()


def _joined(spans) -> F.Column:
    """kind:start:end of sorted spans, comma-joined."""
    names = F.array(*map(F.lit, KINDS))
    return F.concat_ws(",", F.transform(F.array_sort(spans), lambda s: F.concat_ws(
        ":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])))


def find_identifiers(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, spans by rule, spans by context, each an array of (kind, start, end).

    Null and empty texts have none. Rows that repeat an id each keep their own
    spans by rule; what contexts add to them is joined by id, once per row.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text"))
    found = texts.mapInArrow(extract, FOUND).checkpoint()
    seeded = found.select(F.explode("seeds").alias("use")).select("use.*").distinct()
    hashed = [F.xxhash64("pattern").alias("pattern"), F.xxhash64("code").alias("code")]
    uses = _candidates(texts, _bit_map(seeded.select("pattern"))).select("id", *hashed, "start", "end").checkpoint()
    links = (seeded.select(*hashed, F.lit(True).alias("seed")).union(uses.select("pattern", "code", F.lit(False)))
             .groupBy("pattern", "code").agg(F.max("seed").alias("seed")).checkpoint())
    added = (uses.join(confident_codes(links), "code", "left_semi").groupBy("id")
             .agg(F.collect_set(F.struct(F.lit(len(KINDS) - 1).alias("kind"), "start", "end")).alias("more")))
    return (found.drop("seeds").join(added, "id", "left")
            .select("id", "spans", F.coalesce("more", F.array().cast(SPAN)).alias("more")))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal identifiers in every document: counts by rule, and all spans with those found by context."""
    found = find_identifiers(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    count = lambda k: F.size(F.filter("spans", lambda s: s["kind"] == k)).cast("long").alias(f"n_{KINDS[k]}")
    return found.select(F.col("id").alias("doc_id"), *map(count, range(4)), F.sha2(_joined(F.col("spans")), 256).alias("base_sha256"),
                        _joined(F.concat("spans", "more")).alias("spans"))
