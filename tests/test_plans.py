"""Plan checks: the build evaluates no Python, scans each raw export once per base aggregate
and keeps filters and column pruning at the scan."""

import contextlib
import io

from gradewise import jobs
from gradewise.operators import surveys as S
from gradewise.plans import publish, search
from gradewise.plans.repair import RepairedCatalog
from gradewise.session import stored
from gradewise.sources.tables import Tables

from oracle import rows_of_spark


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_base_aggregates_scan_once_without_python(spark, sf001):
    cat = jobs.raw_catalog_of(spark, sf001)
    for df, table in ((cat.offering_grades, "grade_measures"), (cat.survey_levels, "survey_rows")):
        text = plan_text(df)
        assert text.count(f"{table}.parquet") == 1
        assert "EvalPython" not in text and "ArrowEvalPython" not in text
    grades = plan_text(cat.offering_grades)
    assert "ReadSchema: struct<seq:bigint,academic_year:string,course_listing:string,professor:string,measure_names:string,measure_values:string>" in grades
    assert "IsNotNull(measure_values)" in grades


def test_derived_tables_read_only_stored_bases(spark, sf001):
    cat = jobs.catalog_of(spark, sf001)
    for df in (cat.offerings, cat.courses, cat.instructors, cat.rows()):
        text = plan_text(df)
        assert "grade_measures.parquet" not in text and "survey_rows.parquet" not in text
        assert "EvalPython" not in text


def small_index(spark):
    return stored(spark.createDataFrame(
        [(1, "Instructor", "Jan Doe", "Jan Doe", None)],
        "position bigint, type string, text string, id string, department string"), "index")


def test_searches_never_gather_the_ngrams(spark, sf001):
    """An index file is small, but its n-grams are not: they must not be broadcast."""
    found = search.search_catalog(small_index(spark), Tables(spark, sf001).search_terms)
    for df in (found, search.search_top_k(found)):
        assert "SortMergeJoin" in plan_text(df) and "Broadcast" not in plan_text(df)


def test_the_search_index_is_built_without_gathered_tables(spark, sf001):
    text = plan_text(search.search_index(jobs.catalog_of(spark, sf001)))
    assert "SortMergeJoin" in text and "BroadcastHashJoin" not in text


def test_suggestions_never_gather_the_ngrams(spark):
    typed = stored(spark.createDataFrame([("JAN DOW",)], "_q string"), "typed")
    entries = small_index(spark).selectExpr("position", "upper(text) AS _upper")
    text = plan_text(search._closest(typed, entries, 1))
    assert "SortMergeJoin" in text and "Broadcast" not in text


def test_survey_rows_are_combined_without_sorting(spark, sf001):
    rows = Tables(spark, sf001).survey_rows
    sums = S.written_sums(rows)
    assert "Sort" not in plan_text(sums)
    columns = ["level", "course", "department", "instructor", "n_rows", "survey", "_first_seq", "title"]
    assert (rows_of_spark(S.levels_of(sums), columns)
            == rows_of_spark(S.survey_levels(S.scored(rows)), columns))


def test_repair_reads_each_export_once(spark, sf001):
    t = Tables(spark, sf001)
    cat = RepairedCatalog(t.grade_measures, t.survey_rows)
    for df in (cat.offering_grades, cat.survey_levels):
        assert "grade_measures.parquet" not in plan_text(df)
        assert "survey_rows.parquet" not in plan_text(df)


def test_a_catalog_computes_its_keys_once(spark, sf001):
    cat = jobs.catalog_of(spark, sf001)
    assert "Aggregate" not in plan_text(cat.keys)


def test_seen_urls_are_parsed_once(spark, sf001):
    """Every URL is parsed after the visits are made distinct, and all page kinds share one join."""
    t = Tables(spark, sf001)
    keys = stored(spark.createDataFrame([("ABC", "ABC 1", "Jan Doe")],
                                        "department string, course string, instructor string"), "keys")
    text = plan_text(publish.resolve_links(publish.parse_links(t.site_links), keys))
    assert text.count("site_links.parquet") == 1
    assert not any("url_decode" in line for line in text.splitlines() if line.startswith("Condition"))


def test_offerings_are_ranked_in_one_pass(spark, sf001):
    """The GPA and survey peers share their counts instead of a chain of two rankings."""
    assert plan_text(jobs.catalog_of(spark, sf001).offerings).count("percentile_approx") <= 8


def test_survey_levels_are_summed_without_sorting(spark, sf001):
    sums = stored(S.written_sums(Tables(spark, sf001).survey_rows), "sums")
    nodes = [line.split("(")[0].strip(" +-*") for line in plan_text(S.levels_of(sums)).splitlines()]
    above = [node for node in nodes[:nodes.index("Expand")] if node.endswith("Aggregate")]
    assert above[-1] == "HashAggregate"


def test_displayed_numbers_are_read_without_rewriting_them_by_regex(spark, sf001):
    assert "regexp_replace" not in plan_text(jobs.parse_display(spark, sf001))


def test_keys_and_metrics_come_from_one_stored_join(spark, sf001):
    assert "Join" not in plan_text(jobs.catalog_of(spark, sf001).merged_offerings)


def test_course_view_reads_the_offerings_once(spark, sf001):
    """The numbered leaderboard carries the displayed values."""
    assert "/offerings]" not in plan_text(jobs.course_view(spark, sf001))


def test_nested_catalog_reads_the_offerings_once(spark, sf001):
    assert "/offerings]" not in plan_text(jobs.nest_catalog(spark, sf001))


def test_instructor_view_takes_positions_from_the_courses(spark, sf001):
    assert "keys [3]" not in plan_text(jobs.instructor_view(spark, sf001))


def test_survey_shares_are_read_without_regular_expressions(spark, sf001):
    assert "RLIKE" not in plan_text(S.with_scores(Tables(spark, sf001).survey_rows)).upper()
