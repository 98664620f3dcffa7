"""Randomised inputs checked against plain-Python versions of the rules."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from clickpath.plans.streams import run_ad_monitor
from clickpath.schemas import AD_CLICK_LOG
from clickpath.streaming.ad_monitor import MonitorSettings
from tests.test_streaming import land

EPOCH = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def make_clicks(seed, n=120):
    """Made-up ad clicks: few users and ads, arrivals over ~8 one-minute batches."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        arrival = EPOCH + dt.timedelta(seconds=rng.randrange(0, 480), microseconds=rng.randrange(10**6))
        event = arrival - dt.timedelta(seconds=rng.choice([1, 5, 90000, 200000]))
        user, ad = rng.choice([1, 2, 2, 3, 4]), rng.choice([1, 2, 3])
        city = rng.choice(["A_x", "B", "Ö"])
        rows.append([arrival, f"{int(event.timestamp() * 1000)} P{user % 2} {city} {user} {ad}"])
    rows.sort(key=lambda r: r[0])
    return [(i + 1, a.replace(tzinfo=None), line) for i, (a, line) in enumerate(rows)]


def simulate(records, interval=60, threshold=3):
    """Batch by batch, as the rule reads: filter with the list so far, then count and list."""
    batches = defaultdict(list)
    for rid, arrival, line in records:
        b = int(arrival.replace(tzinfo=dt.timezone.utc).timestamp() // interval)
        batches[b].append(line.split())
    counts, listed, stat = Counter(), {}, Counter()
    for b in sorted(batches):
        for ms, prov, city, user, ad in batches[b]:
            day = dt.datetime.fromtimestamp(int(ms) / 1000, dt.timezone.utc).date()
            if int(user) not in listed:
                stat[(day, prov, city, int(ad))] += 1
            counts[(day, int(user), int(ad))] += 1
        for (day, user, ad), c in counts.items():
            if c > threshold and user not in listed:
                listed[user] = b
    return stat, listed, counts


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_monitor_equals_sequential_rule(spark, tmp_path, seed):
    records = make_clicks(seed)
    landing = str(tmp_path / "in")
    df = spark.createDataFrame(records, AD_CLICK_LOG)
    # Three files cut by arrival range, so files split one-minute batches.
    land(spark, df, landing, 3)
    m = run_ad_monitor(spark, landing, "*.parquet", MonitorSettings(), str(tmp_path / "out"),
                       files_per_trigger=1)
    stat, listed, counts = simulate(records)
    got_stat = {(r.date, r.province, r.city, r.ad_id): r.click_count for r in m.table("ad_stat").collect()}
    assert got_stat == dict(stat)
    got_listed = {r.user_id: r.listed_after for r in m.table("ad_blacklist").collect()}
    assert got_listed == {u: dt.datetime.fromtimestamp(b * 60, dt.timezone.utc).replace(tzinfo=None)
                          for u, b in listed.items()}
    got_counts = {(r.date, r.user_id, r.ad_id): r.click_count
                  for r in m.table("ad_user_click_count").collect()}
    assert got_counts == dict(counts)


def walk_rows(seed, copies=0):
    """Made-up page walks of twelve sessions; with ``copies``, some visits are
    repeated that many extra times."""
    rng = random.Random(seed)
    rows = []
    t0 = dt.datetime(2024, 1, 1, 8)
    for s in range(12):
        t = t0 + dt.timedelta(hours=s)
        for _ in range(rng.randrange(1, 15)):
            t += dt.timedelta(seconds=rng.choice([0, 0, 30, 700, 2000]))
            rows.append((dt.date(2024, 1, 1), 7, f"s{s}", rng.randrange(1, 6), t) + (None,) * 8)
    if copies:
        rows += [r for r in rng.sample(rows, 8) for _ in range(copies)]
    return rows


def brute_slices(rows, flow):
    by_session = defaultdict(list)
    for r in rows:
        if r[3] in flow:
            by_session[r[2]].append((r[4], r[3]))
    counts = [0] * len(flow)
    for pages in by_session.values():
        pages.sort()
        if len(pages) >= 2:
            counts[0] += sum(1 for _, p in pages if p == flow[0])
        for (_, a), (_, b) in zip(pages, pages[1:]):
            for i in range(1, len(flow)):
                if (a, b) == (flow[i - 1], flow[i]):
                    counts[i] += 1
    return counts


def sample_rows(seed):
    """Made-up actions over three hours; one row repeats many times, and some
    keywords and categories are null."""
    rng = random.Random(seed)
    rows = []
    for i in range(300):
        t = EPOCH + dt.timedelta(seconds=rng.randrange(0, 3 * 3600))
        rows.append((t.date(), rng.randrange(1, 6), f"s{rng.randrange(20)}", rng.randrange(1, 9),
                     t.replace(tzinfo=None), rng.choice([None, "tea", "Öl"]),
                     rng.choice([None, 1, 2]), None, None, None, None, None, None))
    rows += [rows[0]] * 150 + [rows[1]] * 3
    return rows
