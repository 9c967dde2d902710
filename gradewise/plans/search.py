"""Catalog search: the ordered entry list, substring matching and the first-k matches.

Entry order: each department, followed by its courses in catalog order (a 'Course Code' entry
and, when the course has a title, a 'Course Name' entry), then every hierarchy instructor,
ordered by the first course they appear in and then by name.

Positions are computed arithmetically from per-department and per-course entry counts, so the
only unpartitioned window runs over the department table, whose size is bounded by the code
pattern.

Matching a typed text against entry texts is a substring test. Instead of testing every
(search, entry) pair, both sides are keyed by character n-grams: every entry is indexed under
each of its 1-, 2-, 3- and 6-grams, and each search is routed to its rarest gram of the greatest
of these lengths that fits into it. Any entry that contains the search also contains that gram, so
the equi-join on grams returns every match and the substring test removes the rest.

The n-grams of a small index file take many times its size. Spark plans by the size of the file, so
their joins ask for a sort-merge join; the n-grams are then never gathered on the driver. The joins
that build the index do the same: there are many, and each table gathered for one, however small,
takes 64 MB of the driver's memory.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gradewise.functions.text import strip_unicode
from gradewise.plans.catalog import COURSE_KEY, Catalog
from gradewise.session import stored

INDEX_COLUMNS = ["position", "type", "text", "id", "department"]
MIN_QUERY_UNITS = 2
# The lengths of the indexed n-grams. Long ones are in few entries, so few need the substring test.
GRAMS = (1, 2, 3, 6)
PIECE_GRAMS = GRAMS[1:]
MOST_EDITS = 2
LETTERS_PER_EDIT = 4


def _cumulative_before(order_cols, partition=None):
    w = Window.partitionBy(*partition) if partition else Window.partitionBy()
    return w.orderBy(*order_cols).rowsBetween(Window.unboundedPreceding, -1)


def search_index(cat: Catalog) -> DataFrame:
    courses = (cat.titled_courses
               .withColumn("_entries", F.when(F.col("title") != "", 2).otherwise(1)))
    # Entries before each course inside its department's block.
    courses = courses.withColumn(
        "_before", F.coalesce(F.sum("_entries").over(
            _cumulative_before(["course_position"], ["department"])), F.lit(0)))
    blocks = courses.groupBy("department", "department_position").agg(
        (F.sum("_entries") + 1).alias("_block"))
    blocks = blocks.withColumn(
        "_start", F.coalesce(F.sum("_block").over(_cumulative_before(["department_position"])),
                             F.lit(0)) + 1)
    total = blocks.agg(F.coalesce(F.sum("_block"), F.lit(0)).alias("_total"))

    dept_entries = blocks.select(
        F.col("_start").alias("position"), F.lit("Department").alias("type"),
        F.col("department").alias("text"), F.col("department").alias("id"),
        F.lit(None).cast("string").alias("department"))
    placed = courses.join(blocks.select("department", "_start").hint("merge"), "department")
    code_pos = F.col("_start") + F.col("_before") + 1
    code_entries = placed.select(
        code_pos.alias("position"), F.lit("Course Code").alias("type"),
        F.when(F.col("title") != "", F.concat_ws(" - ", "course", "title"))
        .otherwise(F.col("course")).alias("text"),
        F.col("course").alias("id"), "department")
    name_entries = placed.where(F.col("title") != "").select(
        (code_pos + 1).alias("position"), F.lit("Course Name").alias("type"),
        F.concat(F.col("title"), F.lit(" ("), F.col("course"), F.lit(")")).alias("text"),
        F.col("course").alias("id"), "department")

    # Instructors: ordered by their first (department, course) position, then by name.
    first = (cat.keys.groupBy("instructor")
             .agg(F.min(F.struct("department_position", "course_position", "department",
                                 "course")).alias("_f"))
             .select("instructor", "_f.*"))
    per_course = first.groupBy("department", "department_position", "course",
                               "course_position").agg(F.count(F.lit(1)).alias("_k"))
    per_dept = per_course.groupBy("department_position").agg(F.sum("_k").alias("_dk"))
    per_dept = per_dept.withColumn(
        "_dbefore", F.coalesce(F.sum("_dk").over(_cumulative_before(["department_position"])),
                               F.lit(0)))
    per_course = (per_course
                  .withColumn("_cbefore", F.coalesce(F.sum("_k").over(
                      _cumulative_before(["course_position"], ["department"])), F.lit(0)))
                  .join(per_dept.select("department_position", "_dbefore").hint("merge"),
                        "department_position"))
    within = Window.partitionBy("department", "course").orderBy("instructor")
    people = (first.join(per_course.select("department", "course", "_cbefore", "_dbefore")
                         .hint("merge"), ["department", "course"])
              .crossJoin(F.broadcast(total))
              .select((F.col("_total") + F.col("_dbefore") + F.col("_cbefore")
                       + F.row_number().over(within)).alias("position"),
                      F.lit("Instructor").alias("type"), F.col("instructor").alias("text"),
                      F.col("instructor").alias("id"),
                      F.lit(None).cast("string").alias("department")))
    return (dept_entries.unionByName(code_entries).unionByName(name_entries)
            .unionByName(people).select(*INDEX_COLUMNS))


def utf16_length(c: F.Column) -> F.Column:
    """Length in UTF-16 code units: code points plus one per supplementary character."""
    return F.length(c) + F.length(F.regexp_replace(c, "[^\\x{10000}-\\x{10FFFF}]", ""))


def _grams(text: F.Column, n: int | F.Column) -> F.Column:
    """The distinct n-grams (in code points) of ``text``."""
    grams = F.transform(F.sequence(F.lit(1), F.length(text) - n + 1),
                        lambda i: F.substring(text, i, n))
    return F.when(F.length(text) >= n, F.array_distinct(grams)).otherwise(
        F.array().cast("array<string>"))


def search_catalog(index: DataFrame, search_terms: DataFrame) -> DataFrame:
    """Every (typed text, entry) pair where the entry's upper-cased text contains the trimmed,
    upper-cased typed text, for typed texts of at least two UTF-16 code units."""
    entries = index.withColumn("_upper", F.upper("text"))
    grams = entries.select(
        "position", F.explode(F.flatten(F.array(
            *[_grams(F.col("_upper"), n) for n in GRAMS]))).alias("_gram"))
    # No search is a single character of one byte.
    grams = grams.where(F.octet_length("_gram") >= MIN_QUERY_UNITS)
    freq = grams.groupBy("_gram").agg(F.count(F.lit(1)).alias("_freq"))

    searches = (search_terms.select("search_text").distinct()
                .withColumn("_q", F.upper(strip_unicode("search_text")))
                .where(utf16_length(F.col("_q")) >= MIN_QUERY_UNITS))
    longest = F.greatest(*[F.when(F.length("_q") >= n, n).otherwise(GRAMS[0]) for n in GRAMS])
    q_grams = searches.select("search_text", "_q",
                              F.explode(_grams(F.col("_q"), longest)).alias("_gram"))
    routed = (q_grams.join(freq.hint("merge"), "_gram", "left")
              .groupBy("search_text", "_q")
              .agg(F.min_by("_gram", F.coalesce("_freq", F.lit(0))).alias("_gram")))
    candidates = routed.join(grams.hint("merge"), "_gram").select("search_text", "_q", "position")
    matched = (candidates.join(entries.hint("merge"), "position")
               .where(F.col("_upper").contains(F.col("_q"))))
    return matched.select("search_text", *INDEX_COLUMNS)


def _fewest_edits(text: F.Column, parts: list[F.Column], most: int) -> F.Column:
    """From ``text`` to the closest of ``parts``; null if all take more than ``most`` edits."""
    return F.least(*[F.nullif(F.levenshtein(text, part, most), F.lit(-1)) for part in parts])


def _closest(searches: DataFrame, entries: DataFrame, distance: int) -> DataFrame:
    """``_q`` and ``position`` of the entries with a part that ``distance`` edits turn ``_q`` into.

    That many edits leave one of ``distance`` + 1 pieces of the search as it is. An entry is
    compared only where it has such a piece, and only with what stands before and after it.
    """
    size = F.length("_q")
    cuts = [F.floor(size * i / (distance + 1)).cast("int") for i in range(distance + 2)]
    pieces = searches.select("_q", F.explode(F.array(*[
        F.struct(F.substring(F.col("_q"), F.lit(1), a).alias("before"),
                 F.substring(F.col("_q"), a + 1, b - a).alias("piece"),
                 F.substring(F.col("_q"), b + 1, size).alias("after"))
        for a, b in zip(cuts, cuts[1:])])).alias("_p")).select("_q", "_p.*")
    grams = entries.select("position", "_upper", F.explode(
        F.sequence(F.lit(1), F.length("_upper"))).alias("_at"))
    grams = grams.withColumn("_gram", F.explode(F.array_distinct(F.array(*[
        F.substring(F.col("_upper"), F.col("_at"), F.lit(n)) for n in PIECE_GRAMS]))))
    end = F.col("_at") + F.length("piece")
    changes = range(-distance, distance + 1)
    left = F.substring(F.col("_upper"), F.lit(1), F.col("_at") - 1)
    right = F.substring(F.col("_upper"), end, F.length("_upper"))
    edits = (_fewest_edits(F.col("before"), [F.right(left, F.length("before") + n) for n in changes],
                           distance)
             + _fewest_edits(F.col("after"), [F.left(right, F.length("after") + n) for n in changes],
                             distance))
    longest = F.greatest(*[F.when(F.length("piece") >= n, n).otherwise(PIECE_GRAMS[0])
                           for n in PIECE_GRAMS])
    return (pieces.withColumn("_gram", F.substring("piece", F.lit(1), longest))
            .join(grams.hint("merge"), "_gram")
            .where(F.substring(F.col("_upper"), F.col("_at"), F.length("piece")) == F.col("piece"))
            .where(edits <= distance).select("_q", "position").distinct()
            .withColumn("distance", F.lit(distance).cast("bigint")))


def suggest_searches(index: DataFrame, search_terms: DataFrame) -> DataFrame:
    """For every typed text without a match, all entries that are closest to it.

    The distance is the number of characters to insert, delete or replace before the text is part
    of an entry, ignoring case and outer white space. One edit is allowed for every
    ``LETTERS_PER_EDIT`` characters, and ``MOST_EDITS`` at most.
    """
    typed = search_terms.select("search_text").distinct()
    found = search_catalog(index, search_terms).select("search_text")
    missed = stored(typed.join(found, "search_text", "left_anti")
                    .withColumn("_q", F.upper(strip_unicode("search_text"))), "missed-searches")
    entries = index.select("position", F.upper("text").alias("_upper")).where("_upper != ''")
    open_, offers = missed.select("_q").distinct(), []
    for distance in range(1, MOST_EDITS + 1):
        open_ = open_.where(F.length("_q") >= LETTERS_PER_EDIT * distance)
        offers.append(stored(_closest(open_, entries, distance), "offers"))
        open_ = open_.join(offers[-1], "_q", "left_anti")
    return (missed.join(reduce(DataFrame.unionByName, offers), "_q").join(index, "position")
            .select("search_text", "distance", *INDEX_COLUMNS))


def search_top_k(matches: DataFrame, k: int = 8) -> DataFrame:
    """The first ``k`` matches of each typed text in index order; rank 1 is what Enter opens."""
    order = Window.partitionBy("search_text").orderBy("position")
    return (matches.withColumn("rank", F.row_number().over(order).cast("bigint"))
            .where(F.col("rank") <= k)
            .select("search_text", "rank", *INDEX_COLUMNS))
