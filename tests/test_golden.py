"""The hand-worked catalog: thirteen grade lines and six survey lines with every awkward case
(duplicates, a null first value, '1,234', an extra measure, a suffixed code, a lower-case
code, names in both forms, an unreadable share, an all-blank row).

All names, codes and titles here are made up for the test."""

import pytest
from pyspark.sql import functions as F

from gradewise.plans import search, views
from gradewise.plans.catalog import Catalog
from gradewise.sources.tables import schema_of

GRADES = [
    (1, "2023", "ABC 1000", "Ann Lee", "A Grades", "10"),
    (2, "2023", "ABC 1000", "Ann Lee", "A Grades", "99"),
    (3, "2023", "ABC 1000", "Ann Lee", "B Grades", None),
    (4, "2023", "ABC 1000", "Ann Lee", "B Grades", "5"),
    (5, "2024", "ABC 1000", "Ann Lee", "F Grades", "1"),
    (6, "2023", "ABC 1000", "Bo Kim", "A Grades", "1"),
    (7, "2023", "ABC 1000", "Bo Kim", "B Grades", "7"),
    (8, "2023", "ABC 1000", "Cy Roe", "A Grades", "1,234"),
    (9, "2023", "ABC 1000", "Cy Roe", "A Grades", "50"),
    (10, "2023", "ABC 1000", "Cy Roe", "C Grades", "4"),
    (11, "2023", "ABC 1000", "Di Fox", "Other", "3"),
    (12, "2023", "ABC 2000L", "Ann Lee", "B Grades", "2"),
    (13, "2023", "abc 3000", "Ann Lee", "A Grades", "9"),
]
SURVEYS = [
    (1, "ABC 1000", "Intro", "Lee, Ann", "50%", "50%", "0%", "0%", "0%"),
    (2, "ABC 1000", "Renamed", "Lee, Ann", "100%", "0%", "0%", "0%", "0%"),
    (3, "ABC 1000", "Intro", "Kim, Bo", "0%", "0%", "50%", "40%", "10%"),
    (4, "ABC 1000", "Intro", "Ng, Ed", "80%", "*", None, "20%", "0%"),
    (5, "x1", "Misc", "Kim, Bo", "100%", "0%", "0%", "0%", "0%"),
    (6, "WXYZ 10", "Solo", "Ng, Ed", None, None, None, None, None),
]


@pytest.fixture(scope="module")
def cat(spark):
    grades = spark.createDataFrame(
        [(s, y, None, c, p, m, v) for s, y, c, p, m, v in GRADES], schema_of("grade_measures"))
    surveys = spark.createDataFrame(
        [(s, None, c, t, i, e, vg, g, f, p, None) for s, c, t, i, e, vg, g, f, p in SURVEYS],
        schema_of("survey_rows"))
    return Catalog(grades, surveys)


def test_offerings(cat):
    got = {(r.course, r.position, r.instructor): (r.overall_gpa, r.stats_rank, r.spot_score,
                                                  r.spot_rank, r.total_graded, r.a_pct, r.b_pct)
           for r in views.course_view(cat).collect()}
    assert got == {
        ("ABC 1000", 1, "Ann Lee"): ("3.44", "A", "95.0%", "A", "16", "62.5%", "31.2%"),
        ("ABC 1000", 2, "Bo Kim"): ("3.12", "B", "44.0%", "C", "8", "12.5%", "87.5%"),
        ("ABC 1000", 3, "Cy Roe"): ("2.00", "C", "N/A", "N/A", "4", "0.0%", "0.0%"),
        ("ABC 1000", 4, "Ed Ng"): ("N/A", "N/A", "87.0%", "B", "N/A", "N/A", "N/A"),
        ("ABC 1000", 5, "Di Fox"): ("N/A", "N/A", "N/A", "N/A", "N/A", "N/A", "N/A"),
        ("ABC 2000L", 1, "Ann Lee"): ("3.00", "N/A", "N/A", "N/A", "2", "0.0%", "100.0%"),
        ("WXYZ 10", 1, "Ed Ng"): ("N/A", "N/A", "0.0%", "N/A", "N/A", "N/A", "N/A"),
    }


def test_courses_departments_instructors(cat):
    courses = {r.course: (r.course_name, r.historic_gpa, r.course_stats_rank,
                          r.course_spot_score, r.course_spot_rank)
               for r in cat.course_display.collect()}
    assert courses == {"ABC 1000": ("Intro", "3.14", "A", "80.2%", "N/A"),
                       "ABC 2000L": ("", "3.00", "C", "N/A", "N/A"),
                       "WXYZ 10": ("Solo", "N/A", "N/A", "0.0%", "N/A")}
    depts = {r.department: r.department_gpa for r in cat.department_display.collect()}
    assert depts == {"ABC": "3.13", "WXYZ": "N/A"}
    people = {r.instructor: (r.global_spot, r.spot_rank) for r in cat.instructor_display.collect()}
    assert people == {"Ann Lee": ("95.0%", "A"), "Bo Kim": ("72.0%", "B"), "Ed Ng": ("43.5%", "C")}


def test_divider_search_and_sitemap(cat, spark):
    div = [(r.course, r.instructor) for r in views.ungraded_divider(cat).collect()]
    assert div == [("ABC 1000", "Ed Ng")]
    index = search.search_index(cat)
    rows = sorted(index.collect(), key=lambda r: r.position)
    assert [r.position for r in rows] == list(range(1, 13))
    assert [r.type for r in rows].count("Instructor") == 5
    assert [(r.type, r.text) for r in rows[:4]] == [
        ("Department", "ABC"), ("Course Code", "ABC 1000 - Intro"),
        ("Course Name", "Intro (ABC 1000)"), ("Course Code", "ABC 2000L")]
    terms = spark.createDataFrame([(1, None, "  intro ")], schema_of("search_terms"))
    hits = search.search_catalog(index, terms.withColumn("typed_at", F.current_timestamp()))
    assert hits.count() == 2

    from gradewise.plans import publish
    urls = publish.sitemap_urls(
        cat.course_keys.select("department", "department_position", "course", "course_position"),
        cat.instructors.select("instructor"), "https://x.example/")
    locs = [r.loc for r in sorted(urls.collect(), key=lambda r: r.position)]
    assert len(locs) == 9
    assert locs[:4] == ["https://x.example/", "https://x.example/?dept=ABC",
                        "https://x.example/?course=ABC1000", "https://x.example/?course=ABC2000L"]
    assert locs[-3:] == ["https://x.example/?prof=Ann+Lee", "https://x.example/?prof=Bo+Kim",
                         "https://x.example/?prof=Ed+Ng"]
