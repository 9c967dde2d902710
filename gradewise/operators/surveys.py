"""Survey exports: normalise names, score rating shares and average the scores.

A row's score is 1.0 x excellent + 0.8 x very good + 0.6 x good + 0.35 x fair + 0 x poor, on the
shares as written (not normalised to 100). Scores are computed in decimal arithmetic and the
means are formed from exact decimal sums with a single rounding to double, so equal means are
equal doubles whatever the partitioning or the summation order.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gradewise.functions.text import department_of, flip_name, is_numeral, na_to_null, parse_share, strip_ascii

SHARES = ["excellent", "very_good", "good", "fair", "poor"]
# Weights of the five rating shares in a survey score.
WEIGHTS = {"excellent": "1.0", "very_good": "0.8", "good": "0.6", "fair": "0.35", "poor": "0"}
# Scores are computed and summed in decimals: 12 places for a share, two more for its weight.
SHARE_TYPE = "decimal(30,12)"
SCORE_TYPE = "decimal(38,14)"
SHARE_LIMIT = 1e18


def normalize_names(survey_rows: DataFrame) -> DataFrame:
    return survey_rows.select("seq", F.col("instructor_name").alias("raw"),
                              flip_name("instructor_name").alias("instructor"))


def parse_percents(survey_rows: DataFrame) -> DataFrame:
    return survey_rows.select("seq", *[parse_share(s, "double").alias(s)
                                       for s in SHARES])


def with_scores(survey_rows: DataFrame) -> DataFrame:
    """The rows with ``exact_score``, a decimal that the averages sum without loss, and ``score``.

    ``exact_score`` is null if a share is readable but beyond the range of decimals; ``score`` is
    then computed in doubles. The texts are trimmed and the numerals picked out first, once for both.
    """
    def read(share: str, to: str) -> Column:
        return F.coalesce(F.col(f"_{share}").try_cast(to), F.lit(0).cast(to))

    def trimmed(share: str) -> Column:
        return strip_ascii(F.replace(F.col(share), F.lit("%"), F.lit("")))

    weighted = [s for s in SHARES if float(WEIGHTS[s])]
    terms = [read(s, SHARE_TYPE) * F.lit(WEIGHTS[s]).cast("decimal(3,2)") for s in weighted]
    fits = [read(s, "double") < SHARE_LIMIT for s in SHARES]
    exact = F.when(reduce(and_, fits), sum(terms[1:], terms[0]).try_cast(SCORE_TYPE))
    doubles = [read(s, "double") * float(WEIGHTS[s]) for s in weighted]
    return (survey_rows.withColumns({f"_{s}": trimmed(s) for s in SHARES})
            .withColumns({f"_{s}": F.when(is_numeral(f"_{s}"), F.col(f"_{s}")) for s in SHARES})
            .withColumn("exact_score", exact)
            .withColumn("score", F.coalesce(F.col("exact_score").cast("double"),
                                            sum(doubles[1:], doubles[0])))
            .drop(*[f"_{s}" for s in SHARES]))


def _named(instructor: Column | None = None) -> list[Column]:
    """What the texts of a survey row say: course, title, department and instructor."""
    return [na_to_null("subject_catalog").alias("course"),
            na_to_null("course_name").alias("title"),
            department_of("subject_catalog").alias("department"),
            (flip_name("instructor_name") if instructor is None else instructor).alias("instructor")]


def scored(survey_rows: DataFrame) -> DataFrame:
    """One row per survey row: seq, course, title, department, instructor, score and
    ``exact_score`` (see :func:`with_scores`)."""
    return with_scores(survey_rows).select("seq", *_named(), "score", "exact_score")


def survey_score(survey_rows: DataFrame) -> DataFrame:
    return scored(survey_rows).select("seq", "score")


def exact_mean(total: Column, n: Column) -> Column:
    """The mean of scores from their exact sum. The decimal quotient has 24 places, so equal means
    are equal doubles at any number of rows; only sums of 10^14 or more are divided as doubles."""
    quotient = total.try_cast("decimal(28,14)") / n.cast("decimal(19,0)")
    return F.coalesce(quotient.cast("double"), total.cast("double") / n.cast("double"))


def _mean_aggs() -> list[Column]:
    beyond = F.when(F.col("exact_score").isNull(), F.col("score"))
    return [F.count(F.lit(1)).alias("n_rows"), F.sum("exact_score").alias("_total"),
            F.sum(beyond).alias("_beyond")]


def _mean() -> Column:
    """The mean from the sums of :func:`_mean_aggs`; in doubles if a score was beyond decimals."""
    total = F.coalesce(F.col("_total").cast("double"), F.lit(0.0)) + F.col("_beyond")
    return F.coalesce(total / F.col("n_rows"), exact_mean(F.col("_total"), F.col("n_rows")))


def _finish(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*keys, "n_rows", _mean().alias("survey"))


def course_titles(rows: DataFrame) -> DataFrame:
    """The title on each course's first survey row in file order, even when it is null."""
    first = F.min(F.struct("seq", "title")).alias("first")
    return (rows.where(F.col("course").isNotNull()).groupBy("course").agg(first)
            .select("course", F.col("first.title").alias("title")))


def instructor_course_survey(rows: DataFrame) -> DataFrame:
    keys = ["course", "instructor"]
    return _finish(rows.where(F.col("course").isNotNull()).groupBy(*keys).agg(*_mean_aggs()), keys)


def instructor_survey(rows: DataFrame) -> DataFrame:
    """Mean over all of an instructor's rows, including rows without a course or department."""
    return _finish(rows.groupBy("instructor").agg(*_mean_aggs()), ["instructor"])


def course_survey(rows: DataFrame) -> DataFrame:
    return _finish(rows.where(F.col("course").isNotNull()).groupBy("course").agg(*_mean_aggs()),
                   ["course"])


def survey_rollup(rows: DataFrame) -> DataFrame:
    """Course-instructor, instructor and course means from one grouping-sets aggregation."""
    grouped = (rows.groupingSets([["course", "instructor"], ["instructor"], ["course"]],
                                 "course", "instructor")
               .agg(*_mean_aggs(), F.grouping_id().alias("_gid")))
    level = (F.when(F.col("_gid") == 0, "course_instructor")
             .when(F.col("_gid") == 2, "instructor").when(F.col("_gid") == 1, "course"))
    keep = (F.col("_gid") == 2) | F.col("course").isNotNull()
    return (grouped.where(keep)
            .select(level.alias("level"), "course", "instructor", "n_rows",
                    _mean().alias("survey")))


def _sums(rows: DataFrame, texts: list[str]) -> DataFrame:
    """Count, score sums and lowest ``seq`` of the rows with the same ``texts``. All of them are
    numbers, so the rows are combined in a hash table, without sorting."""
    first = F.when(F.count("seq") == F.count(F.lit(1)), F.min("seq"))
    return rows.groupBy(*texts).agg(*_mean_aggs(), F.min("seq").alias("_first_seq"),
                                    first.alias("_order"))


def written_sums(survey_rows: DataFrame) -> DataFrame:
    """Count and score sums of the survey rows whose course, title and instructor are written
    alike. There are far fewer of them than rows."""
    return _sums(with_scores(survey_rows), ["subject_catalog", "course_name", "instructor_name"])


def levels_of(sums: DataFrame, instructor: Column | None = None) -> DataFrame:
    """The table of :func:`survey_levels` from :func:`written_sums`. The instructor is the flipped
    name unless another column is given."""
    return _levels(sums.select(*_named(instructor), "n_rows", "_total", "_beyond", "_first_seq",
                               "_order"))


def survey_levels(rows: DataFrame) -> DataFrame:
    """Every survey aggregate the catalog needs, from scored rows.

    level 'course_instructor' (course not null): n_rows, survey, department and the lowest
    seq (``_first_seq``, used to order survey-only keys); level 'course': n_rows, survey and
    the title of the first row; level 'instructor' (all rows): n_rows and survey.
    """
    return _levels(_sums(rows, ["course", "title", "department", "instructor"]))


def _levels(sums: DataFrame) -> DataFrame:
    """All levels from one grouping-sets pass over the sums, which is small next to the rows.
    The department is a function of the course, so grouping by it adds no groups.

    The pass keeps the titles of a course apart: it combines numbers only, without sorting. What is
    left is sorted for the first title."""
    keys = ["course", "department", "instructor"]
    totals = [*[F.sum(c).alias(c) for c in ("n_rows", "_total", "_beyond")],
              F.min("_first_seq").alias("_first_seq")]
    order = F.when(F.count("_order") == F.count(F.lit(1)), F.min("_order"))
    grouped = (sums.groupingSets([keys, ["instructor"], ["course", "title"]], *keys, "title")
               .agg(*totals, order.alias("_order"), F.grouping_id().alias("_gid"))
               .groupBy("_gid", *keys)
               .agg(*totals, F.min(F.struct("_order", "title")).alias("_first")))
    # grouping_id bits: course 8, department 4, instructor 2, title 1 (set bit = aggregated away).
    level = (F.when(F.col("_gid") == 1, "course_instructor")
             .when(F.col("_gid") == 13, "instructor").when(F.col("_gid") == 6, "course"))
    keep = (F.col("_gid") == 13) | F.col("course").isNotNull()
    return (grouped.where(keep)
            .select(level.alias("level"), "course", "department", "instructor", "n_rows",
                    _mean().alias("survey"),
                    "_first_seq", F.col("_first.title").alias("title")))


def drop_unkeyed(rows: DataFrame) -> DataFrame:
    """Rows that can enter the hierarchy: with a course and a department."""
    return (rows.where(F.col("course").isNotNull() & F.col("department").isNotNull())
            .select("seq", "department", "course", "instructor"))
