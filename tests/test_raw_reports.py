"""Jobs over the raw exports against plain statements of their results."""

from collections import Counter, defaultdict
from datetime import datetime, timezone

import numpy as np

from gradewise import jobs
from gradewise.operators.effects import adjusted_gpa
from gradewise.operators.matching import name_key
from gradewise.plans.publish import page_traffic
from gradewise.sources.tables import read_table


def dense_effects(rows, penalty=20.0):
    """Adjusted GPAs from the normal equations, written out whole."""
    courses = sorted({r.course for r in rows})
    people = sorted({r.instructor for r in rows})
    place = {("c", c): i for i, c in enumerate(courses)}
    place |= {("t", t): len(courses) + i for i, t in enumerate(people)}
    mean = sum(r.graded * r.gpa for r in rows) / sum(r.graded for r in rows)
    left, right = np.eye(len(place)) * penalty, np.zeros(len(place))
    for r in rows:
        at = [place["c", r.course], place["t", r.instructor]]
        left[np.ix_(at, at)] += r.graded
        right[at] += r.graded * (r.gpa - mean)
    found = np.linalg.solve(left, right)
    return {t: mean + found[place["t", t]] for t in people}


def test_adjusted_gpa_equals_a_dense_solution(spark, sf001):
    rows = [r for r in jobs.instructor_course_gpa(spark, sf001).collect() if r.graded > 0]
    wanted = dense_effects(rows)
    got = jobs.adjusted_gpa(spark, sf001).collect()
    assert {r.instructor for r in got} == set(wanted) and len(got) == len(wanted)
    assert max(abs(r.adjusted_gpa - wanted[r.instructor]) for r in got) < 1e-3
    total = defaultdict(lambda: [0.0, 0.0])
    for r in rows:
        total[r.instructor][0] += r.graded
        total[r.instructor][1] += r.points
    for r in got:
        assert (r.graded, round(r.gpa, 9)) == (
            total[r.instructor][0], round(total[r.instructor][1] / total[r.instructor][0], 9))


def test_equal_gpas_stay_equal_and_no_grades_give_no_rows(spark):
    schema = "course string, instructor string, graded double, points double, gpa double"
    rows = [("A", "x", 10.0, 30.0, 3.0), ("A", "y", 5.0, 15.0, 3.0), ("B", "y", 400.0, 1200.0, 3.0),
            ("B", "z", 0.0, 0.0, None)]
    got = adjusted_gpa(spark.createDataFrame(rows, schema)).collect()
    assert {(r.instructor, round(r.adjusted_gpa, 9)) for r in got} == {("x", 3.0), ("y", 3.0)}
    assert adjusted_gpa(spark.createDataFrame([], schema)).count() == 0


def test_name_keys(spark):
    # Names made up for the test.
    same = ["Doe, Jan Jan", "jan  DOE jan", "JAN,JAN.Doe"]
    rows = spark.createDataFrame([(n,) for n in [*same, "Jan Doe", "Jän Doe Jan", " .,", "NA", None]],
                                 "name string")
    keys = [r[0] for r in rows.select(name_key("name")).collect()]
    assert len(set(keys[:3])) == 1 and len(set(keys[:5])) == 3 and keys[5:] == [None] * 3


def test_page_traffic_counts_each_visit_once(spark, data_root):
    for folder in (str(data_root / "sf0.01"), str(data_root / "odd")):
        links = read_table(spark, folder, "site_links")
        targets = defaultdict(list)
        for r in jobs.resolve_links(spark, folder).collect():
            targets[r.url].append((r.kind, r.department, r.course, r.instructor))
        seen = links.selectExpr("url", "unix_micros(seen_at) as at", "source").collect()
        wanted = Counter()
        for url, at, _ in {tuple(r) for r in seen}:
            day = datetime.fromtimestamp(at // 10**6, timezone.utc).date()
            for page in targets[url]:
                wanted[(day.replace(day=1), *page)] += 1
        got = jobs.page_traffic(spark, folder).collect()
        assert {tuple(r)[:5]: r.visits for r in got} == wanted and len(got) == len(wanted)


def test_months_do_not_depend_on_the_session_time_zone(spark):
    keys = spark.createDataFrame([("ABC", "ABC 1", "Ann Lee")],
                                 "department string, course string, instructor string")
    links = spark.sql("select '/?dept=ABC' url, timestamp_micros(v) seen_at, 's' source "
                      "from values (1711929600000000), (1711929599999999), (-1) t(v)")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for other in ("UTC", "America/Chicago", "Pacific/Auckland"):
            spark.conf.set("spark.sql.session.timeZone", other)
            got = page_traffic(links, keys).selectExpr("string(month)").collect()
            assert sorted(r[0] for r in got) == ["1969-12-01", "2024-03-01", "2024-04-01"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
