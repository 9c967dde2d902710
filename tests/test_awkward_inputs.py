"""Made-up inputs that break simple parsers, in the exports, the surveys and the saved pages."""

import csv
import io

import pytest
from pyspark.sql import functions as F
from gradewise.operators import grades as G
from gradewise.operators import surveys
from gradewise.operators.tiers import approx_tier
from gradewise.plans.catalog import Catalog
from gradewise.sources.catalog_json import CatalogDocument
from gradewise.sources.tables import empty_table

DELIMITED = [
    ",b,c\n,ABC 1000,A Grades,12\n", 'a,b\n12" Format,1\n"x",2" y\n', 'a,"b"c,"d" "e"\n',
    '"1,234",,\n\n\r\n"two\nlines","a ""quoted"" word"\r\n', ',\n,,\n', 'one\n', '"",""\n',
    ' "a",b\n', 'x,"open to the end\nmore',
]


def test_shares_keep_all_their_digits_and_equal_means_are_equal(spark):
    rows = spark.createDataFrame(
        [(1, "41.12345%", "1e-5", "0", "0", "0"), (2, "*", None, "x", "", "7")],
        "seq bigint, excellent string, very_good string, good string, fair string, poor string")
    shares = {r.seq: r for r in surveys.parse_percents(rows).collect()}
    assert (shares[1].excellent, shares[1].very_good) == (41.12345, 1e-5)
    assert (shares[2].excellent, shares[2].poor) == (0.0, 7.0)
    sums = spark.createDataFrame([(1, 3), (10**12 + 1, 3 * (10**12 + 1))], "k bigint, n bigint")
    means = sums.select(surveys.exact_mean((F.col("k") * 10).cast("decimal(38,14)"), F.col("n")))
    assert len({r[0] for r in means.collect()}) == 1


def test_approximate_tiers_hold_their_bounds_for_small_tables(spark):
    for n in (2, 3, 4, 10, 11, 50, 100):
        rows = approx_tier(spark.range(n).select(F.col("id").cast("double").alias("v")), "v", "t")
        for r in rows.collect():
            rank = r.v / (n - 1)
            allowed = {"A"} if rank >= 0.61 else {"A", "B"} if rank >= 0.59 else {"B"} \
                if rank >= 0.31 else {"B", "C"} if rank >= 0.29 else {"C"}
            assert r.t in allowed, (n, r)


def test_no_count_is_too_large_for_the_build(spark):
    schema = ("seq bigint, academic_year string, semester string, course_listing string, "
              "professor string, measure_names string, measure_values string")
    cells = {"Ann": "1e30", "Bo": "1e999", "Cy": "7"}
    grades = spark.createDataFrame([(i, "2020", None, "ABC 1", name, "A Grades", cell)
                                    for i, (name, cell) in enumerate(cells.items())], schema)
    shares = {r.instructor: tuple(r)[3:] for r in G.grade_shares(G.offering_grades(grades)).collect()}
    assert shares == {"Ann": (None, 100.0, 0.0), "Bo": (None, None, 0.0), "Cy": (7, 100.0, 0.0)}
    rows = {r.instructor: r for r in Catalog(grades, empty_table(spark, "survey_rows")).rows().collect()}
    assert [rows[n].total_graded for n in cells] == ["N/A", "N/A", "7"]
    assert [rows[n].overall_gpa for n in cells] == ["4.00", "N/A", "4.00"]
    assert rows["Cy"].historic_gpa == "N/A"


def test_scores_of_shares_beyond_decimals(spark):
    schema = ("seq bigint, subject_catalog string, course_name string, instructor_name string, "
              "excellent string, very_good string, good string, fair string, poor string")
    rows = [(1, "ABC 1", None, "Lee, Ann", "1e19", "0", "0", "0", "1e999"),
            (2, "ABC 1", None, "Lee, Ann", "50", "0", "0", "0", "0"),
            (3, "ABC 2", None, "Lee, Ann", "0", "50%", "0", "0", "0")]
    scored = surveys.scored(spark.createDataFrame(rows, schema))
    assert [r.score for r in scored.orderBy("seq").collect()] == [1e19, 50.0, 40.0]
    assert {r.course: r.survey for r in surveys.course_survey(scored).collect()} == {
        "ABC 1": 5e18, "ABC 2": 40.0}


@pytest.mark.parametrize("text", [
    '{ "departments": {"ABC": {"department_gpa": "3.00", "courses": {}}}}',
    '{"made": 1, "departments": {"ABC": {"department_gpa": "3.00", "courses": {}}}}',
    '{ "departments":\n {"ABC": {"department_gpa": "3.00", "courses": {}}},\n "professors": {}}'])
def test_a_single_document_reads_the_same_in_any_layout(spark, tmp_path, text):
    (tmp_path / "catalog.json").write_text(text)
    rows = CatalogDocument.read(spark, str(tmp_path)).sections().collect()
    assert [tuple(r) for r in rows] == [("departments", "ABC", "3.00", None, 0)]
