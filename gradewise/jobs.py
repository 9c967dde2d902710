"""One function per named job. Each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` is a folder holding the raw tables as ``<name>.parquet``. Jobs whose result is a
written artefact (catalog JSON, sitemap XML, roster text, ingest tables) write it to a fresh
folder under the session's work root and return the artefact read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.functions.text import department_of, na_to_null
from gradewise.operators import grades as G
from gradewise.operators import surveys as S
from gradewise.operators.tiers import approx_tier, bucketed_tier
from gradewise.plans.catalog import Catalog
from gradewise.sources.tables import Tables


def raw_catalog_of(spark: SparkSession, tables_dir: str) -> Catalog:
    """The catalog build over the raw tables, as lazily planned DataFrames."""
    t = Tables(spark, tables_dir)
    return Catalog(t.grade_measures, t.survey_rows)


def catalog_of(spark: SparkSession, tables_dir: str) -> Catalog:
    """The catalog with its two base aggregates written to a fresh folder: one scan of each
    raw export, everything else derived from the stored bases."""
    from gradewise.plans.catalog import store_bases
    from gradewise.session import fresh_dir
    return store_bases(raw_catalog_of(spark, tables_dir), fresh_dir(spark, "catalog-bases"))


def stored_catalog_of(spark: SparkSession, tables_dir: str) -> Catalog:
    """The whole build (bases, keys and the four result tables) written to a fresh folder and
    read back, for jobs that query its tables several times."""
    from gradewise.plans.catalog import store_catalog
    from gradewise.session import fresh_dir
    return store_catalog(raw_catalog_of(spark, tables_dir), fresh_dir(spark, "catalog-tables"))


def _grades(spark, tables_dir) -> DataFrame:
    return Tables(spark, tables_dir).grade_measures


def _scored(spark, tables_dir) -> DataFrame:
    return S.scored(Tables(spark, tables_dir).survey_rows)


# -- grades ---------------------------------------------------------------------------------

def clean_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.clean_measures(_grades(spark, tables_dir))


def dedup_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.dedup_grades(G.clean_measures(_grades(spark, tables_dir)))


def pivot_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.pivot_measures(dedup_grades(spark, tables_dir))


def fill_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.fill_grades(pivot_measures(spark, tables_dir))


def grade_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.grade_points(G.letter_counts(G.clean_measures(_grades(spark, tables_dir))))


def instructor_course_gpa(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.offering_grades(_grades(spark, tables_dir))


def gpa_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-year GPA of every offering, for trends the summed catalog hides."""
    return G.gpa_by_year(G.letter_counts(G.clean_measures(_grades(spark, tables_dir))))


def course_gpa(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.course_gpa(G.offering_grades(_grades(spark, tables_dir)))


def department_gpa(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.department_gpa(G.course_gpa(G.offering_grades(_grades(spark, tables_dir))))


def grade_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.grade_rollup(G.offering_grades(_grades(spark, tables_dir)))


def grade_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.grade_shares(G.offering_grades(_grades(spark, tables_dir)))


def extract_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    codes = (t.grade_measures.select(na_to_null("course_listing").alias("course"))
             .unionByName(t.survey_rows.select(na_to_null("subject_catalog").alias("course")))
             .where(F.col("course").isNotNull()).distinct())
    return codes.select("course", department_of("course").alias("department"))


def adjusted_gpa(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Instructor GPAs that allow for how high each course is graded."""
    from gradewise.operators import effects
    return effects.adjusted_gpa(G.offering_grades(_grades(spark, tables_dir)))


def dfw_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of students who ended each course with a D, an F or a withdrawal."""
    from gradewise.operators import outcomes
    return outcomes.dfw_rates(_grades(spark, tables_dir))


def hide_small_groups(spark: SparkSession, tables_dir: str, min_graded: float = 10) -> DataFrame:
    """The grade totals and GPAs of every level, without those that give single students away."""
    from gradewise.operators import outcomes
    return outcomes.hide_small_groups(grade_rollup(spark, tables_dir), min_graded)


# -- surveys --------------------------------------------------------------------------------

def normalize_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.normalize_names(Tables(spark, tables_dir).survey_rows)


def parse_percents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.parse_percents(Tables(spark, tables_dir).survey_rows)


def survey_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.survey_score(Tables(spark, tables_dir).survey_rows)


def course_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.course_titles(_scored(spark, tables_dir))


def instructor_course_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.instructor_course_survey(_scored(spark, tables_dir))


def instructor_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.instructor_survey(_scored(spark, tables_dir))


def course_survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.course_survey(_scored(spark, tables_dir))


def survey_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.survey_rollup(_scored(spark, tables_dir))


def drop_unkeyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.drop_unkeyed(_scored(spark, tables_dir))


def percentile_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each survey row's score ranked within its course (bucketed: a course may be hot)."""
    rows = _scored(spark, tables_dir).where(F.col("course").isNotNull())
    return bucketed_tier(rows.select("seq", "course", "score"), "score", ["course"], "tier")


def approx_instructor_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    inst = S.instructor_survey(_scored(spark, tables_dir)).select("instructor", "survey")
    return approx_tier(inst, "survey", "survey_tier")


def match_instructors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graded instructors behind survey names that the exact match misses."""
    from gradewise.operators import matching
    t = Tables(spark, tables_dir)
    return matching.match_instructors(t.survey_rows, G.offering_grades(t.grade_measures))


# -- raw rows -------------------------------------------------------------------------------

def audit_exports(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Raw rows that the catalog loses or misreads, written to ``path`` with their reasons. The
    number of rows per reason is logged and written next to it (``<path>_counts``)."""
    import logging

    from gradewise.operators import audit
    from gradewise.session import fresh_dir
    t = Tables(spark, tables_dir)
    path = path or fresh_dir(spark, "quarantine")
    (audit.faulty_grades(t.grade_measures).unionByName(audit.faulty_surveys(t.survey_rows))
     .write.parquet(path))
    faulty = spark.read.parquet(path)
    audit.reason_counts(faulty).write.parquet(f"{path}_counts")
    for row in spark.read.parquet(f"{path}_counts").collect():
        logging.getLogger("gradewise").info("%s: %d rows, %s", row.source, row.n_rows, row.reason)
    return faulty


def hot_course_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shares of all raw rows that each course and instructor holds."""
    from gradewise.operators import concentration
    t = Tables(spark, tables_dir)
    return concentration.row_shares(t.grade_measures, t.survey_rows)


# -- catalog --------------------------------------------------------------------------------

def hierarchy_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_of(spark, tables_dir).keys


def merge_offerings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_of(spark, tables_dir).merged_offerings


def merge_courses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_of(spark, tables_dir).merged_courses


def merge_departments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_of(spark, tables_dir).merged_departments


def instructor_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_of(spark, tables_dir).offerings


def course_tiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_of(spark, tables_dir).courses


def instructor_global_tier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalog_of(spark, tables_dir).instructors


def format_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (catalog_of(spark, tables_dir).offering_display
            .select("department", "course", "instructor", "overall_gpa", "spot_score",
                    "total_graded", "a_pct", "b_pct"))


def catalog_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flat catalog rows, without writing anything."""
    return catalog_of(spark, tables_dir).rows()


# -- views ----------------------------------------------------------------------------------

# Defaults for the page texts and links; callers pass their own institution and site.
ORG = "State U"
ORG_FULL = "State University"
SITE = "Course Stats"
BASE_URL = "https://grades.example.edu/"
EXPORT_BASE = "https://reports.example.edu/views/GradeDistribution.csv"
# The roster slice of one fetch run: items 487 to 2027.
RUN_START, RUN_STOP = 487, 2027


def department_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gradewise.plans import views
    return views.department_view(stored_catalog_of(spark, tables_dir))


def course_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gradewise.plans import views
    return views.course_leaderboard(stored_catalog_of(spark, tables_dir))


def course_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gradewise.plans import views
    return views.course_view(stored_catalog_of(spark, tables_dir))


def ungraded_divider(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gradewise.plans import views
    return views.ungraded_divider(stored_catalog_of(spark, tables_dir))


def parse_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gradewise.plans import views
    return views.parse_display(stored_catalog_of(spark, tables_dir))


def tier_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gradewise.plans import views
    return views.tier_labels(stored_catalog_of(spark, tables_dir))


def instructor_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gradewise.plans import views
    return views.instructor_view(stored_catalog_of(spark, tables_dir))


def page_metadata(spark: SparkSession, tables_dir: str, org: str = ORG,
                  org_full: str = ORG_FULL, site: str = SITE) -> DataFrame:
    from gradewise.plans import views
    return views.page_metadata(catalog_of(spark, tables_dir), org, org_full, site)


# -- search ---------------------------------------------------------------------------------

def search_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gradewise.plans import search
    return search.search_index(catalog_of(spark, tables_dir))


def search_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matches of every typed search; the index is written once and read by both sides of the
    n-gram join."""
    from gradewise.plans import search
    from gradewise.session import fresh_dir
    out = fresh_dir(spark, "search-index")
    search.search_index(catalog_of(spark, tables_dir)).write.parquet(out)
    return search.search_catalog(spark.read.parquet(out), Tables(spark, tables_dir).search_terms)


def search_top_k(spark: SparkSession, tables_dir: str, k: int = 8) -> DataFrame:
    from gradewise.plans import search
    return search.search_top_k(search_catalog(spark, tables_dir), k)


def suggest_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The closest catalog entries for typed searches that find nothing."""
    from gradewise.plans import search
    from gradewise.session import stored
    index = stored(search.search_index(catalog_of(spark, tables_dir)), "search-index")
    return search.suggest_searches(index, Tables(spark, tables_dir).search_terms)


# -- links and sitemap ----------------------------------------------------------------------

def _roster(spark, tables_dir) -> DataFrame:
    from gradewise.plans import roster
    return roster.read_roster(Tables(spark, tables_dir).roster_lines)


def build_links(spark: SparkSession, tables_dir: str, base_url: str = BASE_URL,
                export_base: str = EXPORT_BASE) -> DataFrame:
    from gradewise.plans import publish
    cat = catalog_of(spark, tables_dir)
    pages = publish.page_links(cat.course_keys, cat.instructor_survey, base_url)
    return publish.export_links(_roster(spark, tables_dir), export_base).unionByName(pages)


def _sitemap_inputs(cat: Catalog):
    return (cat.course_keys.select("department", "department_position", "course",
                                   "course_position"),
            cat.instructor_survey.select("instructor"))


def sitemap_urls(spark: SparkSession, tables_dir: str, base_url: str = BASE_URL) -> DataFrame:
    from gradewise.plans import publish
    return publish.sitemap_urls(*_sitemap_inputs(catalog_of(spark, tables_dir)), base_url)


def write_sitemap(spark: SparkSession, tables_dir: str, base_url: str = BASE_URL) -> DataFrame:
    """Write the sitemap to a fresh folder and return it read back."""
    from gradewise.plans import publish
    from gradewise.session import fresh_dir
    out = fresh_dir(spark, "sitemap")
    publish.write_sitemap(sitemap_urls(spark, tables_dir, base_url), out)
    return publish.read_sitemap(spark, out)


def parse_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gradewise.plans import publish
    return publish.parse_links(Tables(spark, tables_dir).site_links)


def resolve_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gradewise.plans import publish
    return publish.resolve_links(parse_links(spark, tables_dir),
                                 catalog_of(spark, tables_dir).keys)


def page_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly visits of every catalog page."""
    from gradewise.plans import publish
    return publish.page_traffic(Tables(spark, tables_dir).site_links,
                                catalog_of(spark, tables_dir).keys)


# -- catalog documents ----------------------------------------------------------------------

def write_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the catalog JSON records to a fresh folder; return (kind, key, json) read back."""
    from gradewise.session import fresh_dir
    from gradewise.sources import catalog_json
    out = fresh_dir(spark, "catalog")
    catalog_json.write_catalog(stored_catalog_of(spark, tables_dir), out)
    return catalog_json.read_records(spark, out).select("kind", "key", "json")


def _written_catalog(spark, tables_dir):
    from gradewise.session import fresh_dir
    from gradewise.sources import catalog_json
    out = fresh_dir(spark, "catalog")
    catalog_json.write_catalog(stored_catalog_of(spark, tables_dir), out)
    return catalog_json.CatalogDocument.read(spark, out)


def read_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written_catalog(spark, tables_dir).sections()


def flatten_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _written_catalog(spark, tables_dir).flat()


def publish_sitemap(spark: SparkSession, tables_dir: str, base_url: str = BASE_URL) -> DataFrame:
    """Written catalog -> URLs in document order -> sitemap XML, returned read back."""
    from gradewise.plans import publish
    from gradewise.session import fresh_dir
    from gradewise.sources.catalog_json import department_order
    doc = _written_catalog(spark, tables_dir)
    courses = (doc.courses()
               .join(department_order(doc.departments), "department")
               .select("department", "department_position", "course",
                       (F.col("course_position") + 1).alias("course_position")))
    people = doc.professors.select(F.col("professor").alias("instructor"))
    out = fresh_dir(spark, "sitemap")
    publish.write_sitemap(publish.sitemap_urls(courses, people, base_url), out)
    written = publish.read_sitemap(spark, out)
    log_count(spark, f"sitemap URLs written to {out}", written)
    return written


# -- roster ---------------------------------------------------------------------------------

def read_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _roster(spark, tables_dir)


def roster_slice(spark: SparkSession, tables_dir: str, start: int = RUN_START,
                 stop: int | None = RUN_STOP) -> DataFrame:
    from gradewise.plans import roster
    return roster.roster_slice(_roster(spark, tables_dir), start, stop)


def request_plan(spark: SparkSession, tables_dir: str, start: int = RUN_START,
                 stop: int | None = RUN_STOP, export_base: str = EXPORT_BASE) -> DataFrame:
    from gradewise.plans import roster
    return roster.request_plan(_roster(spark, tables_dir), start, stop, export_base)


def extract_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gradewise.plans import roster
    return roster.extract_names(Tables(spark, tables_dir).roster_pages)


def drop_placeholders(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gradewise.plans import roster
    return roster.drop_placeholders(extract_names(spark, tables_dir))


def distinct_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gradewise.plans import roster
    return roster.distinct_names(drop_placeholders(spark, tables_dir))


def write_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the distinct roster names as text to a fresh folder; return the lines read back."""
    from gradewise.plans import roster
    from gradewise.session import fresh_dir
    out = fresh_dir(spark, "roster")
    roster.write_lines(distinct_names(spark, tables_dir), out)
    return roster.read_lines(spark, out)


def build_roster(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved pages to the distinct ordered roster, also written as a text file."""
    from gradewise.plans import roster
    from gradewise.session import fresh_dir
    names = distinct_names(spark, tables_dir)
    out = fresh_dir(spark, "roster")
    roster.write_lines(names, out)
    written = roster.read_lines(spark, out)
    log_count(spark, "roster names", written)
    return written.select("position", F.col("line").alias("name"))


def keep_comma_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gradewise.plans import roster
    return roster.keep_comma_names(Tables(spark, tables_dir).roster_pages)


def harvest_filter_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct comma-form names of the filter lists; fails when none is found."""
    from gradewise.plans import roster
    names = roster.harvest_filter_names(Tables(spark, tables_dir).roster_pages)
    if names.isEmpty():
        raise RuntimeError("no instructor names found in the filter lists")
    return names


def element_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labelled elements of the stored pages; the listing is also written as text lines."""
    from gradewise.plans import roster
    from gradewise.session import fresh_dir
    elements = roster.element_inventory(Tables(spark, tables_dir).roster_pages)
    (roster.inventory_lines(elements).orderBy("page_id", "element_index")
     .select(F.col("line").alias("value")).write.text(fresh_dir(spark, "elements")))
    return elements


def log_count(spark: SparkSession, what: str, df: DataFrame) -> int:
    import logging
    n = df.count()
    logging.getLogger("gradewise").info("%s: %d", what, n)
    return n


# -- fetch responses ------------------------------------------------------------------------

def classify_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gradewise.operators import responses as R
    return (R.classify_responses(Tables(spark, tables_dir).fetch_responses)
            .select("seq", "batch_id", "instructor", "outcome"))


def fetch_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roster names whose grades still have to be fetched: the work list of the next run."""
    from gradewise.plans import roster
    return roster.fetch_backlog(_roster(spark, tables_dir), classify_responses(spark, tables_dir))


def run_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gradewise.operators import responses as R
    return R.run_counts(R.classify_responses(Tables(spark, tables_dir).fetch_responses))


def acquire_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole fetch job: classify, cut each run at its login page, parse the successful
    exports, append them to a master grade table and log per-run counts.

    The input folder is read-only, so the rows go to a master created in a fresh folder; pass
    the real master path to :func:`acquire_into` to append to it.
    """
    from gradewise.session import fresh_dir
    return acquire_into(spark, tables_dir, fresh_dir(spark, "master"))


def acquire_into(spark: SparkSession, tables_dir: str, master_path: str) -> DataFrame:
    """Append the parsed successful responses to the master at ``master_path`` and write the
    per-run counts next to it (``<master_path>_runs``)."""
    from gradewise.operators import responses as R
    from gradewise.sources.landing import append_master as append
    classified = R.classify_responses(Tables(spark, tables_dir).fetch_responses)
    rows = R.export_rows(classified.where(F.col("outcome") == "success"))
    R.run_counts(classified).write.mode("append").parquet(f"{master_path}_runs")
    append(spark, master_path, rows, ("response_seq", "record"))
    return rows


# -- landed exports -------------------------------------------------------------------------

def _dialects(spark, tables_dir):
    from gradewise.sources import landing
    return landing.read_delimited(Tables(spark, tables_dir).landing_files)


def read_delimited(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _dialects(spark, tables_dir).select("path", "encoding", "separator", "header")


def skip_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gradewise.sources import landing
    return landing.skip_bad_rows(_dialects(spark, tables_dir)).select("path", "record", "fields")


def trim_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gradewise.sources import landing
    return landing.trim_headers(_dialects(spark, tables_dir))


def tag_exports(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gradewise.sources import landing
    return landing.tag_exports(_dialects(spark, tables_dir)).drop("modified_at")


def latest_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    from gradewise.sources import landing
    return landing.latest_export(Tables(spark, tables_dir).landing_files)


def _master_with_landed(spark, tables_dir) -> DataFrame:
    from gradewise.session import fresh_dir
    from gradewise.sources import landing
    tagged = landing.tag_exports(_dialects(spark, tables_dir))
    return landing.append_after(Tables(spark, tables_dir).grade_measures, tagged,
                                fresh_dir(spark, "appended"))


def append_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master grade table after appending the landed exports.

    The input folder is read-only, so the new rows go to a fresh folder and the master is
    grade_measures followed by them; ``landing.append_master`` appends to a writable master.
    """
    return _master_with_landed(spark, tables_dir)


# -- whole builds ---------------------------------------------------------------------------

def publish_catalog(cat: Catalog, spark: SparkSession, path: str | None = None) -> DataFrame:
    """Store the result tables in ``path``/tables and the catalog JSON in ``path``/json; return the
    flat catalog rows read from the stored tables. Without a path a fresh folder is used."""
    from gradewise.plans.catalog import store_catalog
    from gradewise.session import fresh_dir
    from gradewise.sources import catalog_json
    path = path or fresh_dir(spark, "catalog")
    stored = store_catalog(cat, f"{path}/tables")
    catalog_json.write_catalog(stored, f"{path}/json")
    return stored.rows()


def build_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole batch build: raw grade and survey exports to the published catalog."""
    return publish_catalog(raw_catalog_of(spark, tables_dir), spark)


def repair_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole batch build after mending miswritten course codes and instructor names."""
    from gradewise.plans.repair import RepairedCatalog
    t = Tables(spark, tables_dir)
    return publish_catalog(RepairedCatalog(t.grade_measures, t.survey_rows), spark)


def refresh_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Append the landed exports to the master grades and rebuild the catalog from it."""
    master = _master_with_landed(spark, tables_dir)
    return publish_catalog(Catalog(master, Tables(spark, tables_dir).survey_rows), spark)


def build_from_exports(spark: SparkSession, tables_dir: str, path: str | None = None) -> DataFrame:
    """Whole batch build straight from the raw export files, written to ``path``.

    The files that could not be used are listed with the reason in ``path``/left_out.
    """
    from gradewise.session import fresh_dir
    from gradewise.sources.export_files import MasterExports
    path = path or fresh_dir(spark, "catalog")
    exports = MasterExports(Tables(spark, tables_dir).export_files)
    exports.left_out.write.parquet(f"{path}/left_out")
    log_count(spark, f"export files left out, see {path}/left_out",
              spark.read.parquet(f"{path}/left_out"))
    return publish_catalog(Catalog(exports.grade_measures, exports.survey_rows), spark, path)


def catalog_changes(spark: SparkSession, tables_dir: str, old_path: str | None = None,
                    new_path: str | None = None) -> DataFrame:
    """Every displayed value that the newly landed exports change.

    The catalog saved at ``old_path`` is opened as it is; only if there is none is it built from
    the master exports and saved there. The refreshed catalog is saved at ``new_path``, which a
    later run can name as its old one.
    """
    from gradewise.plans.catalog import saved_catalog, store_catalog
    from gradewise.plans.changes import changed_values
    from gradewise.session import fresh_dir
    old_path = old_path or fresh_dir(spark, "old-catalog")
    old = saved_catalog(spark, old_path) or store_catalog(raw_catalog_of(spark, tables_dir), old_path)
    refreshed = Catalog(_master_with_landed(spark, tables_dir), Tables(spark, tables_dir).survey_rows)
    return changed_values(old, store_catalog(refreshed, new_path or fresh_dir(spark, "new-catalog")))


def nest_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department records of the nested catalog, as exported to JSON."""
    from gradewise.sources import catalog_json
    return catalog_json.nest_catalog(stored_catalog_of(spark, tables_dir))
