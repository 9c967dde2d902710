"""The catalog build: grade and survey exports to ranked department, course and instructor rows.

The hierarchy is the distinct union of (department, course, instructor) keys from graded
offerings and from survey rows that have a course and a department. Every key gets its
offering metrics (GPA, survey mean, graded total, A and B shares) and their tiers within the
course; every course its GPA, survey mean, title and tiers within the department; every
department its GPA; every surveyed instructor a global mean and a tier against all instructors.

Catalog order: departments with grades first, sorted by code point, then survey-only ones by
their first survey row; courses within a department by the same rule. The order keys are
carried as ``department_position`` and ``course_position``.

All results are flat keyed tables; the nested JSON document is an export (``publish``).
"""

from __future__ import annotations

from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.functions.display import count_text, gpa_text, percent_text, tier_text
from gradewise.operators import grades as G
from gradewise.operators import surveys as S
from gradewise.operators.tiers import bucketed_tier, cut_offs, cut_tier, windowed_tier

OFFERING_KEY = ["department", "course", "instructor"]
COURSE_KEY = ["department", "course"]
POSITIONS = ["department_position", "course_position"]
METRICS = ["gpa", "survey", "total_graded", "a_pct", "b_pct"]

CATALOG_COLUMNS = [
    "department", "department_gpa", "course", "course_name", "historic_gpa",
    "course_stats_rank", "course_spot_score", "course_spot_rank", "instructor", "overall_gpa",
    "stats_rank", "spot_score", "spot_rank", "total_graded", "a_pct", "b_pct",
]


def _catalog_order(has_grade: str, key: str, first_seq: str):
    """Sort keys: graded entries first by code point, then the rest by first survey row."""
    return [F.col(has_grade).desc(), F.when(F.col(has_grade), F.col(key)).asc(),
            F.col(first_seq).asc_nulls_last(), F.col(key).asc()]


def course_positions(offering_grades: DataFrame, surveyed: DataFrame) -> DataFrame:
    """Every (department, course) of both sources with the catalog positions of both.

    ``surveyed`` holds the keys of survey rows with a course and a department, with the
    lowest ``seq`` of each as ``_first_seq``. Department positions come from one window over
    the department table, whose size is bounded by the code pattern (three or four capitals);
    course positions from a window partitioned by department.
    """
    marks = [F.max("_graded").alias("_graded"), F.min("_first_seq").alias("_first_seq")]
    graded = offering_grades.select(*COURSE_KEY, F.lit(True).alias("_graded"),
                                    F.lit(None).cast("bigint").alias("_first_seq"))
    courses = (graded.unionByName(surveyed.select(*COURSE_KEY, F.lit(False).alias("_graded"),
                                                  "_first_seq"))
               .groupBy(*COURSE_KEY).agg(*marks))
    departments = courses.groupBy("department").agg(*marks)
    department_pos = departments.select(
        "department",
        F.row_number().over(Window.orderBy(*_catalog_order("_graded", "department",
                                                           "_first_seq"))).cast("bigint")
        .alias("department_position"))
    course_pos = courses.select(
        *COURSE_KEY,
        F.row_number().over(Window.partitionBy("department")
                            .orderBy(*_catalog_order("_graded", "course", "_first_seq"))).cast("bigint")
        .alias("course_position"))
    return course_pos.join(department_pos, "department")


class Catalog:
    """All tables of one catalog build, as lazily planned DataFrames.

    ``grade_measures`` and ``survey_rows`` are the raw exports (either may be empty).
    """

    def __init__(self, grade_measures: DataFrame, survey_rows: DataFrame):
        self.grade_measures = grade_measures
        self.survey_rows = survey_rows

    # -- grade side --------------------------------------------------------------------------
    @cached_property
    def offering_grades(self) -> DataFrame:
        return G.offering_grades(self.grade_measures)

    @cached_property
    def course_grades(self) -> DataFrame:
        return G.course_gpa(self.offering_grades)

    @cached_property
    def department_grades(self) -> DataFrame:
        return G.department_gpa(self.course_grades)

    # -- survey side -------------------------------------------------------------------------
    @cached_property
    def survey_levels(self) -> DataFrame:
        """All survey aggregates of the catalog from one pass over the rows."""
        return S.levels_of(S.written_sums(self.survey_rows))

    def _level(self, level: str) -> DataFrame:
        return self.survey_levels.where(F.col("level") == level)

    @cached_property
    def offering_survey(self) -> DataFrame:
        return self._level("course_instructor").select("course", "instructor", "n_rows",
                                                       "survey")

    @cached_property
    def course_survey(self) -> DataFrame:
        return self._level("course").select("course", "n_rows", "survey")

    @cached_property
    def titles(self) -> DataFrame:
        return self._level("course").select("course", "title")

    @cached_property
    def instructor_survey(self) -> DataFrame:
        return self._level("instructor").select("instructor", "n_rows", "survey")

    @cached_property
    def surveyed_keys(self) -> DataFrame:
        return (self._level("course_instructor").where(F.col("department").isNotNull())
                .select(*OFFERING_KEY, "_first_seq"))

    # -- hierarchy and merges ----------------------------------------------------------------
    @cached_property
    def placed_offerings(self) -> DataFrame:
        """The distinct keys of both sources with their catalog positions and metrics, from one
        join of the two."""
        surveys = (self._level("course_instructor").where(F.col("department").isNotNull())
                   .select(*OFFERING_KEY, "survey"))
        return (G.grade_shares(self.offering_grades, "gpa")
                .join(surveys, OFFERING_KEY, "full_outer")
                .join(course_positions(self.offering_grades, self.surveyed_keys), COURSE_KEY)
                .select(*OFFERING_KEY, *POSITIONS, *METRICS))

    @cached_property
    def keys(self) -> DataFrame:
        return self.placed_offerings.select(*OFFERING_KEY, *POSITIONS)

    @cached_property
    def merged_offerings(self) -> DataFrame:
        return self.placed_offerings.select(*OFFERING_KEY, *METRICS)

    @cached_property
    def course_keys(self) -> DataFrame:
        return self.keys.select(*COURSE_KEY, *POSITIONS).distinct()

    @cached_property
    def titled_courses(self) -> DataFrame:
        """The course keys with their positions and titles, joined without a broadcast."""
        return (self.course_keys.join(self.titles.hint("merge"), "course", "left")
                .withColumn("title", F.coalesce("title", F.lit(""))))

    @cached_property
    def merged_courses(self) -> DataFrame:
        return (self.course_keys.select(*COURSE_KEY)
                .join(self.course_grades.select(*COURSE_KEY, "gpa"), COURSE_KEY, "left")
                .join(self._level("course").select("course", "survey", "title"), "course", "left")
                .select(*COURSE_KEY, F.coalesce("title", F.lit("")).alias("title"), "gpa",
                        "survey"))

    @cached_property
    def merged_departments(self) -> DataFrame:
        return (self.keys.select("department").distinct()
                .join(self.department_grades.select("department", "gpa"), "department", "left"))

    # -- tiers -------------------------------------------------------------------------------
    @cached_property
    def offerings(self) -> DataFrame:
        """The merged offerings with their tiers within the course."""
        def peers(measure: str) -> DataFrame:
            return self.merged_offerings.select(*COURSE_KEY, F.lit(measure).alias("measure"),
                                                F.col(measure).alias("value"))

        cuts = cut_offs(peers("gpa").unionByName(peers("survey")), COURSE_KEY)
        return self.merged_offerings.join(cuts, COURSE_KEY, "left").select(
            *OFFERING_KEY, "gpa", cut_tier("gpa", F.col("cuts")["gpa"]).alias("gpa_tier"),
            "survey", cut_tier("survey", F.col("cuts")["survey"]).alias("survey_tier"),
            "total_graded", "a_pct", "b_pct")

    @cached_property
    def courses(self) -> DataFrame:
        ranked = windowed_tier(self.merged_courses, "gpa", ["department"], "gpa_tier")
        ranked = windowed_tier(ranked, "survey", ["department"], "survey_tier")
        return ranked.select(*COURSE_KEY, "title", "gpa", "gpa_tier", "survey", "survey_tier")

    @cached_property
    def instructors(self) -> DataFrame:
        """Every surveyed instructor ('nan' included) with the tier against all instructors."""
        ranked = bucketed_tier(self.instructor_survey.select("instructor", "survey"), "survey",
                               [], "survey_tier")
        return ranked.select("instructor", "survey", "survey_tier")

    # -- display -----------------------------------------------------------------------------
    @cached_property
    def offering_display(self) -> DataFrame:
        o = self.offerings
        return o.select(
            *OFFERING_KEY, "gpa", "survey",
            gpa_text("gpa").alias("overall_gpa"), tier_text("gpa_tier").alias("stats_rank"),
            percent_text("survey").alias("spot_score"),
            tier_text("survey_tier").alias("spot_rank"),
            count_text("total_graded").alias("total_graded"),
            percent_text("a_pct").alias("a_pct"), percent_text("b_pct").alias("b_pct"))

    @cached_property
    def course_display(self) -> DataFrame:
        return self.courses.select(
            *COURSE_KEY, F.col("title").alias("course_name"),
            gpa_text("gpa").alias("historic_gpa"),
            tier_text("gpa_tier").alias("course_stats_rank"),
            percent_text("survey").alias("course_spot_score"),
            tier_text("survey_tier").alias("course_spot_rank"))

    @cached_property
    def department_display(self) -> DataFrame:
        return self.merged_departments.select("department",
                                              gpa_text("gpa").alias("department_gpa"))

    @cached_property
    def instructor_display(self) -> DataFrame:
        return self.instructors.select("instructor",
                                       percent_text("survey").alias("global_spot"),
                                       tier_text("survey_tier").alias("spot_rank"))

    def rows(self) -> DataFrame:
        """One display row per hierarchy key: the flat form of the catalog."""
        return (self.offering_display.drop("gpa", "survey")
                .join(self.course_display, COURSE_KEY)
                .join(self.department_display, "department")
                .select(*CATALOG_COLUMNS))

    def positioned_rows(self) -> DataFrame:
        """Catalog rows with the two catalog-order keys, which all rows of a course share."""
        return (self.rows()
                .join(self.course_keys, COURSE_KEY)
                .select(*CATALOG_COLUMNS, *POSITIONS))


BASE_TABLES = ("offering_grades", "survey_levels", "keys")
RESULT_TABLES = ("offerings", "courses", "departments", "instructors")


def store_bases(cat: Catalog, path: str) -> StoredCatalog:
    """Write the two base aggregates (per-offering grades, all survey levels) and the hierarchy
    keys with their metrics under ``path`` and return a catalog that derives everything else from
    them.

    Each raw export is scanned once; every later table of the build is computed from these
    catalog-sized tables.
    """
    cat.offering_grades.write.mode("errorifexists").parquet(f"{path}/offering_grades")
    cat.survey_levels.write.mode("errorifexists").parquet(f"{path}/survey_levels")
    based = StoredCatalog(cat.grade_measures.sparkSession, path, results=False)
    based.placed_offerings.write.mode("errorifexists").parquet(f"{path}/keys")
    based.__dict__["placed_offerings"] = based._read("keys")
    return based


def store_catalog(cat: Catalog, path: str) -> StoredCatalog:
    """Write the build under ``path`` as Parquet and return it read back.

    The two base aggregates (per-offering grades and all survey levels) are written first, one
    scan of each raw export, then the hierarchy keys; the four result tables are derived from
    the stored bases and written too. Later views scan these small stored tables instead
    of re-running the build.
    """
    spark = cat.grade_measures.sparkSession
    based = store_bases(cat, path)
    frames = {"offerings": based.offerings, "courses": based.courses,
              "departments": based.merged_departments, "instructors": based.instructors}
    for name, df in frames.items():
        df.write.mode("errorifexists").parquet(f"{path}/{name}")
    return StoredCatalog(spark, path)


def saved_catalog(spark: SparkSession, path: str) -> StoredCatalog | None:
    """The catalog saved under ``path`` by :func:`store_catalog`, or None if there is none."""
    try:
        return StoredCatalog(spark, path)
    except AnalysisException as err:
        if err.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


class StoredCatalog(Catalog):
    """A catalog read from a folder written by :func:`store_catalog`.

    With ``results=False`` only the base aggregates are read and everything else is derived
    from them.
    """

    def __init__(self, spark, path: str, results: bool = True):
        self.spark = spark
        self.path = path
        if results:
            for name, attr in [("keys", "keys"), ("offerings", "offerings"),
                               ("courses", "courses"), ("departments", "merged_departments"),
                               ("instructors", "instructors")]:
                self.__dict__[attr] = self._read(name)
            self.__dict__["keys"] = self.keys.select(*OFFERING_KEY, *POSITIONS)
            self.__dict__["merged_offerings"] = self.offerings.select(*OFFERING_KEY, *METRICS)
            self.__dict__["merged_courses"] = self.courses.select(*COURSE_KEY, "title", "gpa",
                                                                  "survey")

    def _read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.path}/{name}")

    @cached_property
    def offering_grades(self) -> DataFrame:
        return self._read("offering_grades")

    @cached_property
    def survey_levels(self) -> DataFrame:
        return self._read("survey_levels")
