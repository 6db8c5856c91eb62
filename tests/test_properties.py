"""Properties checked against brute force on small rows built here."""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F

from clickstar import schemas
from clickstar.operators import identity
from clickstar.operators.keys import dense_keys
from clickstar.operators.skew import join_per_key, spread_by_key
from clickstar.plans import clean as clean_plan
from tests.test_golden import COUNTRIES, COUNTRY_SCHEMA

BASE = dt.datetime(2025, 12, 20)


def _random_events(seed: int, n: int = 400):
    """Invented events: a hot visitor, repeated rows, repeated keys, blanks and odd ids."""
    rnd = random.Random(seed)
    visitors = ["hot"] * 8 + [f"v{i}" for i in range(12)]
    ids = [None, None, "", "  ", "7", "007", "u12", "13", "guest", "0"]
    browsers = [None, "", "Chrome", "Mobile Safari", "Firefox "]
    oses = [None, "Windows", "iOS", "Android", "Linux"]
    countries = ["US", "nld", "DE", None, "XX", " US"]
    rows = []
    for _ in range(n):
        t = BASE + dt.timedelta(seconds=rnd.randrange(0, 3600) * 30)
        rows.append((rnd.choice(["view", "search", "click"]), t, rnd.choice(visitors), rnd.choice(ids),
                     rnd.choice(browsers), rnd.choice(oses), rnd.choice(countries)))
    rows += rows[:20]
    return rows


def _brute_clean(rows, countries):
    def blank(v):
        return None if v is None or v.strip() == "" else v

    alias = {}
    for a2, a3, num, name, official, _ in countries:
        for a in (a2, a3, num, name, official):
            if a is not None:
                alias.setdefault(a.lower(), name)
    out = sorted({(e, t, v, blank(u), blank(b), blank(o), c) for e, t, v, u, b, o, c in rows}, key=lambda r: (r[2], r[1], r[0]))
    by_v = {}
    for r in out:
        by_v.setdefault(r[2], []).append(r)
    result = []
    for v, rs in by_v.items():
        complete = sorted((r for r in rs if r[4] is not None and r[5] is not None), key=lambda r: (r[1], r[0], r[4], r[5]))
        fb, fo = (complete[0][4], complete[0][5]) if complete else (None, None)
        filled = []
        for e, t, _, u, b, o, c in rs:
            m = re.search(r"\d+", u) if u is not None else None
            filled.append([e, t, v, m.group(0) if m else None, b if b is not None else fb, o if o is not None else fo,
                           alias.get(c.lower(), "Unknown") if c is not None else "Unknown"])
        known = sorted((r for r in filled if r[3] is not None), key=lambda r: (r[1], r[0], r[3]))
        first = known[0][3] if known else None
        for r in filled:
            if r[3] is None:
                r[3] = first
        distinct = {r[3] for r in filled if r[3] is not None}
        if len(distinct) > 1:
            latest = max((r for r in filled if r[3] is not None), key=lambda r: (r[1], r[0], r[3]))[3]
            filled = [r for r in filled if r[3] == latest]
        result += [tuple(r) for r in filled]
    return sorted(result, key=repr)


def test_clean_matches_brute_force_for_any_partitioning(spark):
    countries = spark.createDataFrame(COUNTRIES, COUNTRY_SCHEMA)
    for seed in (1, 2):
        rows = _random_events(seed)
        expected = _brute_clean(rows, COUNTRIES)
        raw = spark.createDataFrame(rows, schemas.RAW)
        for parts, buckets in ((1, 1), (5, 3), (11, 40)):
            got = clean_plan.clean_events(raw.repartition(parts), countries, buckets=buckets)
            assert sorted((tuple(r) for r in got.collect()), key=repr) == expected


def test_dense_keys_distributed_equals_row_number(spark):
    rnd = random.Random(5)
    values = sorted({"".join(rnd.choice("0123456789ab") for _ in range(rnd.randint(1, 6))) for _ in range(500)})
    df = spark.createDataFrame([(v,) for v in values], "k string").repartition(7)
    for partitions in (5, None):
        got = sorted((r["id"], r["k"]) for r in dense_keys(df, ["k"], partitions=partitions).collect())
        assert got == list(enumerate(values, start=1))


def test_rank_matches_brute_force(spark):
    rows = _random_events(3)
    df = spark.createDataFrame(rows, schemas.RAW).dropDuplicates()
    got = {tuple(r[:7]): r["rank"] for r in identity.rank_visitor_events(df, bucket="minute").collect()}
    uniq = set(rows)
    for r in uniq:
        expected = 1 + sum(1 for o in uniq if o[2] == r[2] and (o[1], o[0]) > (r[1], r[0]))
        assert got[r] == expected


def test_spread_keeps_duplicates_together(spark):
    rows = _random_events(6)
    df = spark.createDataFrame(rows, schemas.RAW)
    spread, hot = spread_by_key(df, ["unique_visitor_id"], list(schemas.RAW_COLUMNS), buckets=4)
    assert [r[0] for r in hot.collect()] == ["hot"]
    per_row = spread.groupBy(*schemas.RAW_COLUMNS).agg(F.count_distinct("_salt").alias("s"))
    assert per_row.where(F.col("s") > 1).count() == 0
    assert spread.where(F.col("unique_visitor_id") == "hot").select("_salt").distinct().count() > 1


def test_every_key_above_an_even_share_is_split(spark):
    rows = spark.range(20_000).select((F.col("id") % 100).alias("k"), "id")
    rows = rows.union(spark.range(50).select(F.col("id") + 1000, "id"))
    spread, hot = spread_by_key(rows, ["k"], ["id"], buckets=300)
    assert hot.count() == 100
    salts = spread.groupBy("k").agg(F.count_distinct("_salt").alias("n"))
    assert salts.where("k < 100 and n = 1 or k >= 1000 and n > 1").count() == 0
    joined = join_per_key(spread, rows.groupBy("k").agg(F.count("id").alias("n")), ["k"], hot)
    assert sorted(map(tuple, joined.select("k", "id", "n").collect())) == sorted(
        (r["k"], r["id"], 200 if r["k"] < 100 else 1) for r in rows.collect()
    )
