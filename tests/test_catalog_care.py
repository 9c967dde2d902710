"""Catalog repair, outcome shares, hidden groups and search suggestions."""

import re
from collections import defaultdict

import pandas as pd
import pytest

from gradewise import jobs
from gradewise.operators.outcomes import hide_small_groups
from gradewise.plans.repair import repair_code
from gradewise.plans.search import suggest_searches
from gradewise.sources.tables import read_table


def test_repair_code(spark):
    codes = {" abc1234l": "ABC 1234L", "ABCD 1": "ABCD 1", "abc 12 34": "ABC 1234",
             "ab 12": "ab 12", "abcde1": "abcde1", "abc": "abc", "éab1": "éab1", "": "", None: None}
    rows = spark.createDataFrame([(c,) for c in codes], "code string")
    assert {r.code: r.mended for r in rows.select("code", repair_code("code").alias("mended")).collect()} == codes


def words(name):
    return tuple(sorted(w for w in re.split(r"[\s,.]+", name.lower()) if w))


def tidy(name):
    parts = name.strip().split(",")
    return " ".join((f"{parts[1]} {parts[0]}" if len(parts) > 1 else name).split())


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_repaired_catalog_is_the_catalog_of_mended_tables(spark, data_root, tmp_path, which):
    """The exports are mended row by row in plain Python and then built in the ordinary way."""
    folder = str(data_root / which)
    frames = {t: read_table(spark, folder, t).toPandas() for t in ("grade_measures", "survey_rows")}
    fields = {"grade_measures": ("course_listing", "professor"),
              "survey_rows": ("subject_catalog", "instructor_name")}
    missing = {"", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan"}
    named = {}
    for table, (code, name) in fields.items():
        frame = frames[table].sort_values("seq", kind="stable")
        for i, c, n in zip(frame.index, frame[code], frame[name]):
            if isinstance(c, str):
                close = re.sub(r"\s", "", c).upper()
                if re.match("[A-Z]{3,4}[0-9]", close):
                    c = re.sub("^[A-Z]+", lambda m: m[0] + " ", close)
                frames[table].at[i, code] = c
                if isinstance(n, str) and n not in missing and words(n):
                    frames[table].at[i, name] = named.setdefault((c, words(n)), tidy(n))
    for table, frame in frames.items():
        frame = frame.astype(object).where(pd.notna(frame), None)
        schema = read_table(spark, folder, table).schema
        spark.createDataFrame(frame.to_dict("records"), schema).write.parquet(f"{tmp_path}/{table}.parquet")
    got, want = (sorted(map(tuple, jobs.__dict__[job](spark, d).collect()))
                 for job, d in (("repair_catalog", folder), ("catalog_rows", str(tmp_path))))
    assert got == want and got


def test_hidden_members_cannot_be_worked_out(spark, sf001):
    shown = jobs.hide_small_groups(spark, sf001).collect()
    graded = {(r.department, r.course, r.instructor): r.graded
              for r in jobs.grade_rollup(spark, sf001).collect()}
    hidden_sum = defaultdict(float)
    for r in shown:
        assert r.hidden == (r.graded is None)
        if r.hidden:
            hidden_sum[r.department, r.course if r.instructor else None] += graded[
                r.department, r.course, r.instructor]
    for r in shown:
        if r.level != "offering" and not r.hidden:
            assert hidden_sum.get((r.department, r.course), 10) >= 10


def test_the_next_larger_member_covers_a_single_small_one(spark):
    schema = "level string, department string, course string, instructor string, graded double, points double, gpa double"
    rows = [("department", "ABC", None, None, 63.0, 0.0, 2.0), ("course", "ABC", "ABC 1", None, 63.0, 0.0, 2.0),
            *[("offering", "ABC", "ABC 1", i, g, 0.0, 2.0)
              for i, g in (("a", 3.0), ("c", 20.0), ("b", 20.0), ("d", 20.0), ("e", 0.0))]]
    got = hide_small_groups(spark.createDataFrame(rows, schema)).where("level = 'offering'").collect()
    assert {r.instructor: r.hidden for r in got} == {"a": True, "b": True, "c": False, "d": False}


def distance_within(q, text):
    """Fewest edits that turn ``q`` into a part of ``text``."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(q, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j - 1] + (a != b), last[j] + 1, row[-1] + 1))
    return min(row)


def test_suggestions_are_all_closest_entries(spark):
    texts = ["Jan Doe", "Joan Doe", "ABC 1234 - Algebra II", "Linear Algebra (ABC 2)", "Öl und Gas",
             "ABC", "Statistics 100%_", "statistik", "x"]
    index = spark.createDataFrame(
        [(i, "Instructor", t, t, None) for i, t in enumerate(texts)],
        "position bigint, type string, text string, id string, department string")
    typed = ["jan dow", " JAN DOW ", "jon doe", "algbra", "algebra", "statistiks 10", "ol und", "abd", "öl ung gus",
             "xxxxxxxx", "abcd", "zzz", "", None, "linaer algebra", "jnadoe", "1234 - lgebra", "100%__"]
    got = defaultdict(set)
    for r in suggest_searches(index, spark.createDataFrame([(t,) for t in typed * 2], "search_text string")).collect():
        assert r.position not in {p for p, _ in got[r.search_text]}
        got[r.search_text].add((r.position, r.distance))
    want = {}
    for t in filter(None, typed):
        q = t.strip().upper()
        far = [distance_within(q, x.upper()) for x in texts]
        if 0 < min(far) <= min(2, len(q) // 4):
            want[t] = {(i, d) for i, d in enumerate(far) if d == min(far)}
    assert dict(got) == want and len(want) > 6
