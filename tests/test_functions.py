"""Edge cases of the column expressions and the tier operators."""

import random

import pytest
from pyspark.sql import functions as F

from gradewise.functions.display import display_key, gpa_text, percent_text
from gradewise.functions.text import (
    department_of, flip_name, is_numeral, parse_numeral, parse_share, strip_unicode)
from gradewise.operators.tiers import approx_tier, bucketed_tier, cut_offs, cut_tier, windowed_tier


def one_column(spark, values, expr, kind="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i INT, v {kind}")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("v"))).collect()]


def test_numerals(spark):
    values = ["1,234", "12d", "nan", "inf", "1e2", ".5", " 12", "12.0", "-", "+3", "12.", "1f"]
    assert one_column(spark, values, parse_numeral) == [
        None, None, None, None, 100.0, 0.5, 12.0, 12.0, None, 3.0, 12.0, None]


def test_shares(spark):
    values = ["41.5%", "41.5", "*", "", None, "N/A", " 7 %"]
    got = [float(x) for x in one_column(spark, values, parse_share)]
    assert got == [41.5, 41.5, 0.0, 0.0, 0.0, 0.0, 7.0]


def test_departments(spark):
    values = ["ABC 1000", "ABC1000", "ABCDE 1", "AB 1", "abc 1", " ABC 1", "x1", "99 1000",
              None, "NULL"]
    assert one_column(spark, values, department_of) == [
        "ABC", "ABC", "ABCD", None, None, None, None, None, None, None]


def test_names(spark):
    # Made-up names in every shape an export carries.
    values = ["Doe, Jan", "Doe, Jr., Jan", "Doe,", None, "NA", "O'Neil, Ann", "\tDoe, Jan  ",
              "Jan  Doe", "Zoë Ådahl", " Jan Doe "]
    assert one_column(spark, values, flip_name) == [
        "Jan Doe", "Jr. Doe", " Doe", "nan", "nan", "Ann O'Neil", "Jan Doe", "Jan  Doe",
        "Zoë Ådahl", "Jan Doe"]


def test_rounding(spark):
    assert one_column(spark, [3.125, 2.675, 2.665, None, 1234.5], gpa_text, "double") == [
        "3.12", "2.67", "2.67", "N/A", "1234.50"]
    assert one_column(spark, [95.0, 31.25, None], percent_text, "double") == [
        "95.0%", "31.2%", "N/A"]
    assert one_column(spark, ["3.12", "95.0%", "N/A", "x"], display_key) == [
        3.12, 95.0, -1.0, -1.0]


def brute_tier(value, peers):
    peers = [p for p in peers if p is not None]
    if value is None or len(set(peers)) <= 1:
        return "N/A"
    n, c = len(peers), sum(p <= value for p in peers)
    if 10 * (c - 1) >= 6 * (n - 1):
        return "A"
    if 10 * (c - 1) >= 3 * (n - 1):
        return "B"
    return "C"


@pytest.mark.parametrize("peers,want", [
    ([3.0], ["N/A"]), ([3.0, 3.0], ["N/A", "N/A"]), ([1.0, 2.0], ["C", "A"]),
    ([1.0, 2.0, 2.0], ["C", "A", "A"]), ([1.0, 1.0, 2.0], ["B", "B", "A"]),
    ([1.0, None, 2.0], ["C", "N/A", "A"])])
def test_tier_cases(spark, peers, want):
    df = spark.createDataFrame([(i, "g", v) for i, v in enumerate(peers)], "i INT, g STRING, v DOUBLE")
    for ranked in (windowed_tier(df, "v", ["g"], "t"), bucketed_tier(df, "v", ["g"], "t", 2)):
        assert [r.t for r in ranked.orderBy("i").collect()] == want


def test_tiers_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        g = "hot" if i % 3 else f"g{rng.randrange(40)}"
        v = None if rng.random() < 0.05 else float(rng.randrange(60)) / 4
        rows.append((i, g, v))
    df = spark.createDataFrame(rows, "i INT, g STRING, v DOUBLE")
    by_group = {}
    for _, g, v in rows:
        by_group.setdefault(g, []).append(v)
    want = {i: brute_tier(v, by_group[g]) for i, g, v in rows}
    for ranked in (windowed_tier(df, "v", ["g"], "t"), bucketed_tier(df, "v", ["g"], "t", 8)):
        assert {r.i: r.t for r in ranked.collect()} == want
    everyone = [v for _, _, v in rows]
    whole = bucketed_tier(df, "v", [], "t", 16)
    assert {r.i: r.t for r in whole.collect()} == {i: brute_tier(v, everyone) for i, _, v in rows}


def test_approx_tier_bounds(spark):
    rng = random.Random(3)
    vals = [rng.random() * 100 for _ in range(5000)] + [50.0] * 300
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i INT, v DOUBLE")
    got = {r.i: r.t for r in approx_tier(df, "v", "t").collect()}
    n = len(vals)
    srt = sorted(vals)
    import bisect
    for i, v in enumerate(vals):
        r = (bisect.bisect_right(srt, v) - 1) / (n - 1)
        t = got[i]
        if r >= 0.61:
            assert t == "A"
        elif 0.31 <= r < 0.59:
            assert t == "B"
        elif r < 0.29:
            assert t == "C"
    ties = {got[i] for i, v in enumerate(vals) if v == 50.0}
    assert len(ties) == 1


def test_every_unicode_white_space_is_trimmed(spark):
    texts = [chr(c) + "a" + chr(c) + "b" + chr(c) for c in range(1, 0x3100)]
    got = (spark.createDataFrame([(t,) for t in texts], "t string")
           .select("t", strip_unicode("t").alias("s")).collect())
    assert all(row.s == row.t.strip() for row in got)


def test_cut_offs_give_the_same_tiers_as_windows(spark):
    draw = random.Random(7)
    rows = [(i, f"g{i % 7}", draw.choice([None, 1.0, *[draw.random() for _ in range(6)]]))
            for i in range(400)] + [(900, "alone", 2.0), (901, "equal", 1.0), (902, "equal", 1.0)]
    df = spark.createDataFrame(rows, "i int, g string, value double")
    cuts = cut_offs(df.withColumn("measure", F.lit("m")), ["g"])
    ranked = df.join(cuts, "g", "left").withColumn("tier", cut_tier("value", F.col("cuts")["m"]))
    columns = ["i", "tier"]
    assert (sorted(ranked.select(columns).collect())
            == sorted(windowed_tier(df, "value", ["g"], "tier").select(columns).collect()))


def test_cut_offs_of_small_and_large_groups_are_alike(spark):
    """Groups above the size that is sorted in one task are counted in buckets."""
    draw = random.Random(8)
    rows = [(i, "large" if i % 4 else "small", draw.choice([None, 1.0, draw.random()]))
            for i in range(200)]
    df = spark.createDataFrame(rows, "i int, g string, value double")
    want = sorted(windowed_tier(df, "value", ["g"], "tier").select("i", "tier").collect())
    for most in (0, 60, 1000):
        cuts = cut_offs(df.withColumn("measure", F.lit("m")), ["g"], most)
        ranked = df.join(cuts, "g", "left").withColumn("tier", cut_tier("value", F.col("cuts")["m"]))
        assert sorted(ranked.select("i", "tier").collect()) == want


def test_numerals_are_told_without_a_regular_expression(spark):
    texts = {"12": 12.0, "-1.5": -1.5, "+.5": 0.5, "5.": 5.0, "1e2": 100.0, "inf": None, "nan": None,
             "12d": None, "1f": None, "0x1p3": None, "\u06631": None, "12\x00": None, "\x0112": None,
             "1,234": None, ".": None, "-": None, "": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for to in ("double", "decimal(20,4)"):
        got = df.select("t", F.when(is_numeral("t"), F.col("t").try_cast(to)).cast("double")).collect()
        assert dict(map(tuple, got)) == texts
