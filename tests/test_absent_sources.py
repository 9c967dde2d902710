"""A build goes on with one source absent; jobs over absent inputs give no rows, not errors."""

import shutil

import pytest

from gradewise import jobs
from gradewise.sources.tables import MalformedSourceError


@pytest.fixture()
def only_grades(tmp_path, sf001):
    shutil.copy(f"{sf001}/grade_measures.parquet", tmp_path / "grade_measures.parquet")
    return str(tmp_path)


def test_build_without_surveys(spark, only_grades, sf001):
    rows = jobs.build_catalog(spark, only_grades).collect()
    assert rows and all(r.spot_score == "N/A" and r.course_name == "" for r in rows)
    graded = jobs.instructor_course_gpa(spark, sf001).count()
    assert len(rows) == graded


def test_absent_pages_and_roster(spark, only_grades):
    assert jobs.build_roster(spark, only_grades).count() == 0
    assert jobs.read_roster(spark, only_grades).count() == 0
    assert jobs.instructor_global_tier(spark, only_grades).count() == 0


def test_malformed_source_raises(spark, tmp_path):
    spark.createDataFrame([(1, "x")], "seq BIGINT, line STRING").write.parquet(
        str(tmp_path / "grade_measures.parquet"))
    with pytest.raises(MalformedSourceError):
        jobs.build_catalog(spark, str(tmp_path))
