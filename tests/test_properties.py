"""Properties: partition independence, totals agree across levels, appends are idempotent,
generated links resolve."""

from pyspark.sql import functions as F

from gradewise import jobs
from gradewise.operators import grades as G
from gradewise.operators import surveys as S
from gradewise.plans import publish
from gradewise.sources.tables import Tables

from oracle import rows_of_spark


def test_results_do_not_depend_on_partitioning(spark, sf001):
    t = Tables(spark, sf001)
    base = None
    for n in (1, 7, 23):
        gm = t.grade_measures.repartition(n)
        sr = t.survey_rows.repartition(n)
        out = (rows_of_spark(G.offering_grades(gm), ["department", "course", "instructor", "gpa"]),
               rows_of_spark(S.survey_levels(S.scored(sr)),
                             ["level", "course", "instructor", "n_rows", "survey"]))
        base = base or out
        assert out == base


def test_graded_totals_agree_at_all_levels(spark, sf001):
    roll = jobs.grade_rollup(spark, sf001)
    sums = {(r.level, r.department): r.total for r in
            roll.groupBy("level", "department").agg(F.sum("graded").alias("total")).collect()}
    for (level, dept), total in sums.items():
        assert total == sums[("department", dept)]


def test_refresh_is_idempotent(spark, sf001):
    first = jobs.refresh_catalog(spark, sf001)
    again = jobs.refresh_catalog(spark, sf001)
    assert rows_of_spark(first, first.columns) == rows_of_spark(again, again.columns)


def test_generated_links_resolve(spark, sf001):
    cat = jobs.stored_catalog_of(spark, sf001)
    urls = publish.sitemap_urls(
        cat.course_keys.select("department", "department_position", "course", "course_position"),
        cat.instructors.select("instructor"), "https://x.example/")
    links = urls.select(F.col("loc").alias("url"), F.lit(None).cast("timestamp").alias("seen_at"),
                        F.lit(None).cast("string").alias("source"))
    parsed = publish.parse_links(links)
    resolved = publish.resolve_links(parsed, cat.keys)
    kinds = {r.kind: r.n for r in resolved.groupBy("kind").agg(F.countDistinct("url").alias("n"))
             .collect()}
    n_dept = cat.keys.select("department").distinct().count()
    n_course_urls = (cat.course_keys.select(F.replace("course", F.lit(" "), F.lit("")))
                     .distinct().count())
    assert kinds.get("dept") == n_dept
    assert kinds.get("course") == n_course_urls
    surveyed_in_hierarchy = cat.instructors.join(cat.keys.select("instructor").distinct(),
                                                 "instructor").count()
    assert kinds.get("prof", 0) == surveyed_in_hierarchy


def test_append_master_orders_new_rows_after_the_old(spark, sf001):
    master = jobs.append_master(spark, sf001)
    old = Tables(spark, sf001).grade_measures
    top = old.agg(F.max("seq")).first()[0]
    assert master.count() == old.count() + jobs.tag_exports(spark, sf001).count()
    assert master.where(F.col("seq") <= top).count() == old.count()
    new = master.where(F.col("seq") > top)
    assert new.where(F.col("semester").isNotNull()).count() == 0
    files = {r.path: r.modified_at for r in Tables(spark, sf001).landing_files.collect()}
    assert len({r.seq for r in new.collect()}) == new.count()
    ordered = [r for r in jobs.tag_exports(spark, sf001).collect()]
    ordered.sort(key=lambda r: (files[r.path], r.path, r.record))
    got = [(r.professor, r.measure_names, r.measure_values)
           for r in new.orderBy("seq").collect()]
    assert got == [(r.professor, r.measure_names, r.measure_values) for r in ordered]
