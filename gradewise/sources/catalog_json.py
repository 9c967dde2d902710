"""The nested catalog as JSON: one record per department and one per surveyed instructor.

Department record::

    {"department": D, "department_gpa": "3.13",
     "courses": {C: {"course_name", "historic_gpa", "stats_rank", "spot_score", "spot_rank",
                     "professors": {P: {"overall_gpa", "stats_rank", "spot_score",
                                        "spot_rank", "total_graded", "a_pct", "b_pct"}}}}}

Instructor record: ``{"professor": P, "global_spot": "72.0%", "spot_rank": "B"}``.

Every leaf is display text. Records are written sorted by catalog order (departments, then
instructors by name), and course and instructor maps keep catalog and leaderboard order, so a
reader recovers the document order from file order. The single-document form (top-level
``departments`` and ``professors`` maps) is read as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType, StringType, StructField, StructType

from gradewise.plans.catalog import CATALOG_COLUMNS, COURSE_KEY, Catalog

OFFERING_FIELDS = ["overall_gpa", "stats_rank", "spot_score", "spot_rank", "total_graded",
                   "a_pct", "b_pct"]
COURSE_FIELDS = ["course_name", "historic_gpa", "stats_rank", "spot_score", "spot_rank"]

_S = StringType()
OFFERING_TYPE = StructType([StructField(f, _S) for f in OFFERING_FIELDS])
COURSE_TYPE = StructType([StructField(f, _S) for f in COURSE_FIELDS]
                         + [StructField("professors", MapType(_S, OFFERING_TYPE))])
RECORD_TYPE = StructType([
    StructField("department", _S), StructField("department_gpa", _S),
    StructField("courses", MapType(_S, COURSE_TYPE)),
    StructField("professor", _S), StructField("global_spot", _S), StructField("spot_rank", _S)])
DOCUMENT_TYPE = StructType([
    StructField("departments", MapType(_S, StructType([
        StructField("department_gpa", _S), StructField("courses", MapType(_S, COURSE_TYPE))]))),
    StructField("professors", MapType(_S, StructType([
        StructField("global_spot", _S), StructField("spot_rank", _S)])))])


def _ordered_map(key: str, value, order) -> F.Column:
    """A map built from the group's entries in ``order`` (map order is kept by writers)."""
    entries = F.collect_list(F.struct(order.alias("o"), F.col(key).alias("k"), value.alias("v")))
    by_order = F.array_sort(entries, lambda a, b: F.when(a["o"] < b["o"], -1)
                            .when(a["o"] > b["o"], 1).otherwise(0))
    return F.map_from_entries(F.transform(by_order, lambda e: F.struct(e["k"], e["v"])))


def nest_catalog(cat: Catalog) -> DataFrame:
    """Department records (department, department_gpa, courses) with their catalog position.

    Each level is one aggregation: instructors into their course, courses into their
    department. A record holds one department, the unit the catalog is served by.
    """
    from gradewise.plans.views import leaderboard
    prof = F.struct(*[F.col(f) for f in OFFERING_FIELDS])
    per_course = (leaderboard(cat).groupBy(*COURSE_KEY)
                  .agg(_ordered_map("instructor", prof, F.col("position")).alias("professors")))
    course = F.struct(F.col("course_name"), F.col("historic_gpa").alias("historic_gpa"),
                      F.col("course_stats_rank").alias("stats_rank"),
                      F.col("course_spot_score").alias("spot_score"),
                      F.col("course_spot_rank").alias("spot_rank"), F.col("professors"))
    courses = (cat.course_display
               .join(cat.course_keys.select(*COURSE_KEY, "course_position",
                                            "department_position"), COURSE_KEY)
               .join(per_course, COURSE_KEY))
    per_dept = (courses.groupBy("department", "department_position")
                .agg(_ordered_map("course", course, F.col("course_position")).alias("courses")))
    return (per_dept.join(cat.department_display, "department")
            .select("department_position", "department", "department_gpa", "courses"))


def catalog_records(cat: Catalog) -> DataFrame:
    """(kind, key, order, json) for every department and surveyed instructor record."""
    depts = nest_catalog(cat).select(
        F.lit("department").alias("kind"), F.col("department").alias("key"),
        F.lit(0).alias("_group"), F.col("department_position").cast("string").alias("_o1"),
        F.to_json(F.struct("department", "department_gpa", "courses")).alias("json"))
    people = cat.instructor_display.select(
        F.lit("professor").alias("kind"), F.col("instructor").alias("key"),
        F.lit(1).alias("_group"), F.lit(None).cast("string").alias("_o1"),
        F.to_json(F.struct(F.col("instructor").alias("professor"), "global_spot",
                           "spot_rank")).alias("json"))
    return depts.unionByName(people)


def write_catalog(cat: Catalog, path: str) -> None:
    """Write the records as JSON lines under ``path``, in document order."""
    records = catalog_records(cat)
    dept_order = F.when(F.col("_group") == 0, F.col("_o1").cast("bigint"))
    (records.orderBy(F.col("_group"), dept_order.asc_nulls_last(), F.col("key"))
     .select("json").write.mode("errorifexists").text(path))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Written records in file order: (kind, key, json, record, _order)."""
    lines = (spark.read.text(path)
             .select(F.col("value").alias("json"),
                     F.col("_metadata.file_name").alias("_file"),
                     F.col("_metadata.file_block_start").alias("_block"),
                     F.monotonically_increasing_id().alias("_row"))
             .where(F.trim("json") != ""))
    parsed = lines.withColumn("record", F.from_json("json", RECORD_TYPE))
    kind = F.when(F.col("record.department").isNotNull(), "department").when(
        F.col("record.professor").isNotNull(), "professor")
    key = F.coalesce("record.department", "record.professor")
    return parsed.select(kind.alias("kind"), key.alias("key"), "json", "record",
                         F.struct("_file", "_block", "_row").alias("_order"))


def _is_document(spark: SparkSession, path: str) -> bool:
    """Whether a catalog is one document, by the keys of its first line. A line that is no JSON
    object by itself is the start of a document too."""
    keys = F.json_object_keys("value")
    whole = F.coalesce(F.arrays_overlap(keys, F.array(F.lit("departments"), F.lit("professors"))),
                       F.lit(True))
    first = spark.read.text(path).where(F.trim("value") != "").select(whole).head()
    return bool(first and first[0])


class CatalogDocument:
    """A written catalog, read back as departments (in order) and instructors."""

    def __init__(self, departments: DataFrame, professors: DataFrame):
        # departments: _order, department, department_gpa, courses (ordered map)
        # professors: _order, professor, global_spot, spot_rank
        self.departments = departments
        self.professors = professors

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> CatalogDocument:
        if _is_document(spark, path):
            doc = spark.read.schema(DOCUMENT_TYPE).json(path, multiLine=True)
            depts = doc.select(F.posexplode_outer("departments").alias("_order", "department",
                                                                       "d"))
            depts = depts.where(F.col("department").isNotNull()).select(
                F.struct(F.col("_order")).alias("_order"), "department",
                F.col("d.department_gpa").alias("department_gpa"),
                F.col("d.courses").alias("courses"))
            profs = doc.select(F.explode_outer("professors").alias("professor", "p"))
            profs = profs.where(F.col("professor").isNotNull()).select(
                F.struct(F.col("professor")).alias("_order"), "professor",
                F.col("p.global_spot").alias("global_spot"),
                F.col("p.spot_rank").alias("spot_rank"))
            return cls(depts, profs)
        rec = read_records(spark, path)
        depts = rec.where(F.col("kind") == "department").select(
            "_order", "key", F.col("record.department_gpa").alias("department_gpa"),
            F.col("record.courses").alias("courses")).withColumnRenamed("key", "department")
        profs = rec.where(F.col("kind") == "professor").select(
            "_order", F.col("key").alias("professor"),
            F.col("record.global_spot").alias("global_spot"),
            F.col("record.spot_rank").alias("spot_rank"))
        return cls(depts, profs)

    def sections(self) -> DataFrame:
        """One row per department and instructor entry (section, key, value, rank, n_courses)."""
        d = self.departments.select(
            F.lit("departments").alias("section"), F.col("department").alias("key"),
            F.col("department_gpa").alias("value"), F.lit(None).cast("string").alias("rank"),
            F.coalesce(F.size("courses"), F.lit(0)).cast("bigint").alias("n_courses"))
        p = self.professors.select(
            F.lit("professors").alias("section"), F.col("professor").alias("key"),
            F.col("global_spot").alias("value"), F.col("spot_rank").alias("rank"),
            F.lit(None).cast("bigint").alias("n_courses"))
        return d.unionByName(p)

    def courses(self) -> DataFrame:
        """Course entries with their document order: department order and map position."""
        return self.departments.select(
            "_order", "department", "department_gpa",
            F.posexplode("courses").alias("course_position", "course", "c"))

    def flat(self) -> DataFrame:
        """One row per (department, course, instructor) leaf, every value as text."""
        c = self.courses()
        rows = c.select("department", "department_gpa", "course", "c",
                        F.explode("c.professors").alias("instructor", "p"))
        return rows.select(
            "department", "department_gpa", "course",
            F.col("c.course_name").alias("course_name"),
            F.col("c.historic_gpa").alias("historic_gpa"),
            F.col("c.stats_rank").alias("course_stats_rank"),
            F.col("c.spot_score").alias("course_spot_score"),
            F.col("c.spot_rank").alias("course_spot_rank"),
            "instructor", *[F.col(f"p.{f}").alias(f) for f in OFFERING_FIELDS]
        ).select(*CATALOG_COLUMNS)


def department_order(departments: DataFrame) -> DataFrame:
    """(department, department_position) from the document order of department entries."""
    return departments.select(
        "department",
        F.row_number().over(Window.orderBy("_order")).cast("bigint").alias("department_position"))
