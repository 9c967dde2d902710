"""DuckDB SQL that states what the grade, survey and tier jobs return.

Each constant is a complete query over the raw tables registered as views under their table
names (``grade_measures``, ``survey_rows``, ...). They are the independent statements the test
suite compares the Spark jobs with; nothing in the library runs them.
"""

# Shared definitions: missing-value tokens, numerals, departments, names and scores.
_BASE = r"""
WITH
tokens(t) AS (VALUES (''), ('NA'), ('N/A'), ('n/a'), ('NULL'), ('null'), ('None'), ('NaN'),
  ('nan'), ('-NaN'), ('-nan'), ('<NA>'), ('#NA'), ('#N/A'), ('#N/A N/A'), ('1.#IND'),
  ('-1.#IND'), ('1.#QNAN'), ('-1.#QNAN')),
clean AS (
  SELECT seq, academic_year, course_listing, professor, measure_names,
    CASE WHEN regexp_full_match(trim(measure_values, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                                '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN CAST(trim(measure_values, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) END AS value
  FROM grade_measures
  WHERE measure_values IS NOT NULL AND measure_values NOT IN (SELECT t FROM tokens)),
dedup AS (
  SELECT * FROM clean
  QUALIFY row_number() OVER (PARTITION BY academic_year, course_listing, measure_names, professor
                             ORDER BY seq) = 1),
filled AS (
  SELECT academic_year, course_listing, professor,
    coalesce(max(value) FILTER (WHERE measure_names = 'A Grades'), 0) AS a_grades,
    coalesce(max(value) FILTER (WHERE measure_names = 'B Grades'), 0) AS b_grades,
    coalesce(max(value) FILTER (WHERE measure_names = 'C Grades'), 0) AS c_grades,
    coalesce(max(value) FILTER (WHERE measure_names = 'D Grades'), 0) AS d_grades,
    coalesce(max(value) FILTER (WHERE measure_names = 'F Grades'), 0) AS f_grades
  FROM dedup GROUP BY ALL),
icg_sums AS (
  SELECT nullif(regexp_extract(course_listing, '^[A-Z]{3,4}'), '') AS department,
    course_listing AS course, professor AS instructor,
    sum(a_grades) AS a_grades, sum(b_grades) AS b_grades, sum(c_grades) AS c_grades,
    sum(d_grades) AS d_grades, sum(f_grades) AS f_grades
  FROM filled
  WHERE course_listing IS NOT NULL AND professor IS NOT NULL
    AND course_listing NOT IN (SELECT t FROM tokens)
    AND nullif(regexp_extract(course_listing, '^[A-Z]{3,4}'), '') IS NOT NULL
  GROUP BY ALL),
icg AS (
  SELECT *, a_grades + b_grades + c_grades + d_grades + f_grades AS graded,
    4 * a_grades + 3 * b_grades + 2 * c_grades + d_grades AS points,
    CASE WHEN a_grades + b_grades + c_grades + d_grades + f_grades > 0
         THEN (4 * a_grades + 3 * b_grades + 2 * c_grades + d_grades)
              / (a_grades + b_grades + c_grades + d_grades + f_grades) END AS gpa
  FROM icg_sums),
cgpa AS (
  SELECT department, course, sum(graded) AS graded, sum(points) AS points,
    CASE WHEN sum(graded) > 0 THEN sum(points) / sum(graded) END AS gpa
  FROM icg GROUP BY ALL),
dgpa AS (
  SELECT department, sum(graded) AS graded, sum(points) AS points,
    CASE WHEN sum(graded) > 0 THEN sum(points) / sum(graded) END AS gpa
  FROM cgpa GROUP BY ALL),
share_text AS (
  SELECT seq, subject_catalog, course_name, instructor_name,
    list_transform([excellent, very_good, good, fair, poor],
      lambda x: trim(replace(x, '%', ''), ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS s
  FROM survey_rows),
shares AS (
  SELECT seq, subject_catalog, course_name, instructor_name,
    list_transform(s, lambda x: CASE WHEN regexp_full_match(x, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                THEN CAST(CAST(x AS DOUBLE) AS DECIMAL(20,4)) ELSE 0::DECIMAL(20,4) END) AS v
  FROM share_text),
named AS (
  SELECT seq,
    CASE WHEN subject_catalog IN (SELECT t FROM tokens) THEN NULL ELSE subject_catalog END AS course,
    CASE WHEN course_name IN (SELECT t FROM tokens) THEN NULL ELSE course_name END AS title,
    regexp_replace(instructor_name, '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS t,
    instructor_name IS NULL OR instructor_name IN (SELECT t FROM tokens) AS missing_name,
    (v[1] * 1.0 + v[2] * 0.8 + v[3] * 0.6 + v[4] * 0.35)::DECIMAL(24,6) AS score_dec
  FROM shares),
scored AS (
  SELECT seq, course, title,
    CASE WHEN course IS NULL THEN NULL ELSE nullif(regexp_extract(course, '^[A-Z]{3,4}'), '') END AS department,
    CASE WHEN missing_name THEN 'nan'
         WHEN contains(t, ',') THEN
           regexp_replace(split_part(t, ',', 2), '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g')
           || ' ' ||
           regexp_replace(split_part(t, ',', 1), '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g')
         ELSE t END AS instructor,
    score_dec::DOUBLE AS score,
    (score_dec * 1000000)::DECIMAL(30,0) AS units
  FROM named),
ics AS (
  SELECT course, instructor, count(*) AS n_rows, sum(units)::DOUBLE / (count(*) * 1000000.0) AS survey
  FROM scored WHERE course IS NOT NULL GROUP BY ALL),
isv AS (
  SELECT instructor, count(*) AS n_rows, sum(units)::DOUBLE / (count(*) * 1000000.0) AS survey
  FROM scored GROUP BY ALL),
csv_ AS (
  SELECT course, count(*) AS n_rows, sum(units)::DOUBLE / (count(*) * 1000000.0) AS survey
  FROM scored WHERE course IS NOT NULL GROUP BY ALL),
titles AS (
  SELECT course, arg_min_null(title, seq) AS title FROM scored WHERE course IS NOT NULL GROUP BY ALL),
skeys AS (
  SELECT department, course, instructor, min(seq) AS first_seq
  FROM scored WHERE course IS NOT NULL AND department IS NOT NULL GROUP BY ALL),
keys0 AS (
  SELECT department, course, instructor, bool_or(graded) AS graded, min(first_seq) AS first_seq
  FROM (SELECT department, course, instructor, true AS graded, NULL::BIGINT AS first_seq FROM icg
        UNION ALL SELECT department, course, instructor, false, first_seq FROM skeys)
  GROUP BY ALL),
cagg AS (
  SELECT department, course, bool_or(graded) AS graded, min(first_seq) AS first_seq
  FROM keys0 GROUP BY ALL),
cpos AS (
  SELECT department, course, row_number() OVER (PARTITION BY department ORDER BY
      graded DESC, CASE WHEN graded THEN course END, first_seq NULLS LAST, course) AS course_position
  FROM cagg),
dagg AS (
  SELECT department, bool_or(graded) AS graded, min(first_seq) AS first_seq
  FROM cagg GROUP BY ALL),
dpos AS (
  SELECT department, row_number() OVER (ORDER BY
      graded DESC, CASE WHEN graded THEN department END, first_seq NULLS LAST, department) AS department_position
  FROM dagg),
hkeys AS (
  SELECT k.department, k.course, k.instructor, d.department_position, c.course_position
  FROM keys0 k JOIN cpos c USING (department, course) JOIN dpos d USING (department)),
offers AS (
  SELECT k.department, k.course, k.instructor, g.gpa, s.survey,
    CASE WHEN g.graded > 0 THEN CAST(trunc(g.graded) AS BIGINT) END AS total_graded,
    CASE WHEN g.graded > 0 THEN g.a_grades / g.graded * 100 END AS a_pct,
    CASE WHEN g.graded > 0 THEN g.b_grades / g.graded * 100 END AS b_pct
  FROM hkeys k LEFT JOIN icg g USING (department, course, instructor)
  LEFT JOIN ics s USING (course, instructor)),
mcourses AS (
  SELECT c.department, c.course, coalesce(t.title, '') AS title, g.gpa, s.survey
  FROM cpos c LEFT JOIN cgpa g USING (department, course) LEFT JOIN csv_ s USING (course)
  LEFT JOIN titles t USING (course))
"""


def _tier(value: str, partition: str) -> str:
    """Integer form of the 60th/30th percentile tier over a window partition."""
    part = f"PARTITION BY {partition}" if partition else ""
    n = f"count({value}) OVER ({part})"
    c = f"count({value}) OVER ({part} ORDER BY {value} RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"
    single = f"min({value}) OVER ({part}) = max({value}) OVER ({part})"
    return (f"CASE WHEN {value} IS NULL OR coalesce({single}, true) THEN 'N/A' "
            f"WHEN 10 * ({c} - 1) >= 6 * ({n} - 1) THEN 'A' "
            f"WHEN 10 * ({c} - 1) >= 3 * ({n} - 1) THEN 'B' ELSE 'C' END")


DEDUP_GRADES_SQL = _BASE + "SELECT * FROM dedup"
FILL_GRADES_SQL = _BASE + "SELECT * FROM filled"
GRADE_POINTS_SQL = _BASE + """SELECT academic_year, course_listing, professor,
  a_grades + b_grades + c_grades + d_grades + f_grades AS graded,
  4 * a_grades + 3 * b_grades + 2 * c_grades + d_grades AS points FROM filled"""
INSTRUCTOR_COURSE_GPA_SQL = _BASE + "SELECT * FROM icg"
COURSE_GPA_SQL = _BASE + "SELECT * FROM cgpa"
DEPARTMENT_GPA_SQL = _BASE + "SELECT * FROM dgpa"
GRADE_SHARES_SQL = _BASE + """SELECT department, course, instructor,
  CASE WHEN graded > 0 THEN CAST(trunc(graded) AS BIGINT) END AS total_graded,
  CASE WHEN graded > 0 THEN a_grades / graded * 100 END AS a_pct,
  CASE WHEN graded > 0 THEN b_grades / graded * 100 END AS b_pct FROM icg"""
SURVEY_SCORE_SQL = _BASE + "SELECT seq, score FROM scored"
INSTRUCTOR_COURSE_SURVEY_SQL = _BASE + "SELECT * FROM ics"
INSTRUCTOR_SURVEY_SQL = _BASE + "SELECT * FROM isv"
COURSE_SURVEY_SQL = _BASE + "SELECT * FROM csv_"
COURSE_TITLES_SQL = _BASE + "SELECT * FROM titles"
PERCENTILE_TIER_SQL = _BASE + f"""SELECT seq, course, score, {_tier('score', 'course')} AS tier
  FROM scored WHERE course IS NOT NULL"""
HIERARCHY_KEYS_SQL = _BASE + "SELECT * FROM hkeys"
MERGE_OFFERINGS_SQL = _BASE + "SELECT * FROM offers"
MERGE_COURSES_SQL = _BASE + "SELECT * FROM mcourses"
MERGE_DEPARTMENTS_SQL = _BASE + """SELECT d.department, g.gpa FROM dpos d
  LEFT JOIN dgpa g USING (department)"""
INSTRUCTOR_TIERS_SQL = _BASE + f"""SELECT department, course, instructor,
  gpa, {_tier('gpa', 'department, course')} AS gpa_tier,
  survey, {_tier('survey', 'department, course')} AS survey_tier,
  total_graded, a_pct, b_pct FROM offers"""
COURSE_TIERS_SQL = _BASE + f"""SELECT department, course, title,
  gpa, {_tier('gpa', 'department')} AS gpa_tier,
  survey, {_tier('survey', 'department')} AS survey_tier FROM mcourses"""
INSTRUCTOR_GLOBAL_TIER_SQL = _BASE + f"""SELECT instructor, survey,
  {_tier('survey', '')} AS survey_tier FROM isv"""
EXTRACT_DEPARTMENT_SQL = _BASE + """SELECT course, nullif(regexp_extract(course, '^[A-Z]{3,4}'), '') AS department
  FROM (SELECT course_listing AS course FROM grade_measures UNION SELECT subject_catalog FROM survey_rows)
  WHERE course IS NOT NULL AND course NOT IN (SELECT t FROM tokens)"""

ORACLES = {
    "dedup_grades": DEDUP_GRADES_SQL,
    "fill_grades": FILL_GRADES_SQL,
    "grade_points": GRADE_POINTS_SQL,
    "instructor_course_gpa": INSTRUCTOR_COURSE_GPA_SQL,
    "course_gpa": COURSE_GPA_SQL,
    "department_gpa": DEPARTMENT_GPA_SQL,
    "grade_shares": GRADE_SHARES_SQL,
    "extract_department": EXTRACT_DEPARTMENT_SQL,
    "survey_score": SURVEY_SCORE_SQL,
    "instructor_course_survey": INSTRUCTOR_COURSE_SURVEY_SQL,
    "instructor_survey": INSTRUCTOR_SURVEY_SQL,
    "course_survey": COURSE_SURVEY_SQL,
    "course_titles": COURSE_TITLES_SQL,
    "percentile_tier": PERCENTILE_TIER_SQL,
    "hierarchy_keys": HIERARCHY_KEYS_SQL,
    "merge_offerings": MERGE_OFFERINGS_SQL,
    "merge_courses": MERGE_COURSES_SQL,
    "merge_departments": MERGE_DEPARTMENTS_SQL,
    "instructor_tiers": INSTRUCTOR_TIERS_SQL,
    "course_tiers": COURSE_TIERS_SQL,
    "instructor_global_tier": INSTRUCTOR_GLOBAL_TIER_SQL,
}


CLEAN_MEASURES_SQL = _BASE + "SELECT * FROM clean"
GRADE_ROLLUP_SQL = _BASE + """
SELECT 'offering' AS level, department, course, instructor, graded, points, gpa FROM icg
UNION ALL SELECT 'course', department, course, NULL, graded, points, gpa FROM cgpa
UNION ALL SELECT 'department', department, NULL, NULL, graded, points, gpa FROM dgpa"""
SURVEY_ROLLUP_SQL = _BASE + """
SELECT 'course_instructor' AS level, course, instructor, n_rows, survey FROM ics
UNION ALL SELECT 'instructor', NULL, instructor, n_rows, survey FROM isv
UNION ALL SELECT 'course', course, NULL, n_rows, survey FROM csv_"""
DROP_UNKEYED_SQL = _BASE + """SELECT seq, department, course, instructor FROM scored
  WHERE course IS NOT NULL AND department IS NOT NULL"""
NORMALIZE_NAMES_SQL = _BASE + """SELECT s.seq, r.instructor_name AS raw, s.instructor
  FROM scored s JOIN survey_rows r USING (seq)"""
PARSE_PERCENTS_SQL = _BASE + """SELECT seq, v[1]::DOUBLE AS excellent, v[2]::DOUBLE AS very_good,
  v[3]::DOUBLE AS good, v[4]::DOUBLE AS fair, v[5]::DOUBLE AS poor FROM shares"""

# Display strings: printf rounds the exact binary value half to even, as the catalog does.
_DISPLAY = _BASE + """,
tiered AS (
  SELECT department, course, instructor,
    gpa, """ + _tier("gpa", "department, course") + """ AS gpa_tier,
    survey, """ + _tier("survey", "department, course") + """ AS survey_tier,
    total_graded, a_pct, b_pct FROM offers),
shown AS (
  SELECT department, course, instructor,
    coalesce(printf('%.2f', gpa), 'N/A') AS overall_gpa,
    coalesce(printf('%.1f%%', survey), 'N/A') AS spot_score,
    coalesce(CAST(total_graded AS VARCHAR), 'N/A') AS total_graded,
    coalesce(printf('%.1f%%', a_pct), 'N/A') AS a_pct,
    coalesce(printf('%.1f%%', b_pct), 'N/A') AS b_pct,
    coalesce(CAST(printf('%.2f', gpa) AS DOUBLE), -1) AS gpa_key,
    coalesce(CAST(printf('%.1f', survey) AS DOUBLE), -1) AS survey_key
  FROM tiered),
board AS (
  SELECT *, row_number() OVER (PARTITION BY department, course
      ORDER BY gpa_key DESC, survey_key DESC, instructor) AS position FROM shown),
ctiered AS (
  SELECT department, course, title, gpa, """ + _tier("gpa", "department") + """ AS gpa_tier,
    survey, """ + _tier("survey", "department") + """ AS survey_tier FROM mcourses)
"""
FORMAT_METRICS_SQL = _DISPLAY + """SELECT department, course, instructor, overall_gpa, spot_score,
  total_graded, a_pct, b_pct FROM shown"""
PARSE_DISPLAY_SQL = _DISPLAY + "SELECT department, course, instructor, gpa_key, survey_key FROM shown"
COURSE_LEADERBOARD_SQL = _DISPLAY + """SELECT department, course, position, instructor, overall_gpa,
  spot_score FROM board"""
UNGRADED_DIVIDER_SQL = _DISPLAY + """SELECT department, course, min(position) AS position,
  arg_min(instructor, position) AS instructor
  FROM board b WHERE overall_gpa = 'N/A'
    AND EXISTS (SELECT 1 FROM board g WHERE g.department = b.department AND g.course = b.course
                AND g.overall_gpa <> 'N/A')
  GROUP BY ALL"""
DEPARTMENT_VIEW_SQL = _DISPLAY + """SELECT c.department,
    coalesce(printf('%.2f', d.gpa), 'N/A') AS department_gpa, p.course_position AS position,
    c.course, c.title, coalesce(printf('%.2f', c.gpa), 'N/A') AS historic_gpa,
    c.gpa_tier AS stats_rank, coalesce(printf('%.1f%%', c.survey), 'N/A') AS spot_score,
    c.survey_tier AS spot_rank
  FROM ctiered c JOIN cpos p USING (department, course) LEFT JOIN dgpa d USING (department)"""
LATEST_EXPORT_SQL = """SELECT folder, arg_max(path, (modified_at, path)) AS path,
  max(modified_at) AS modified_at
FROM landing_files GROUP BY folder
HAVING count(*) FILTER (WHERE suffix(path, '.csv')) > 0
   AND count(*) FILTER (WHERE suffix(path, '.crdownload')) = 0"""
EXTRACT_NAMES_SQL = r"""SELECT page_id, CAST(i AS BIGINT) AS position,
  regexp_replace(replace(m, '&amp;', '&'), '^[\s\p{Z}\x{85}\x{1c}-\x{1f}]+|[\s\p{Z}\x{85}\x{1c}-\x{1f}]+$', '', 'g') AS name
FROM (SELECT page_id, unnest(regexp_extract_all(html, '<a class="FIText" title="([^\n]*?)">', 1)) AS m,
             generate_subscripts(regexp_extract_all(html, '<a class="FIText" title="([^\n]*?)">', 1), 1) AS i
      FROM roster_pages)"""

GPA_BY_YEAR_SQL = _BASE + """SELECT academic_year,
  nullif(regexp_extract(course_listing, '^[A-Z]{3,4}'), '') AS department,
  course_listing AS course, professor AS instructor, a_grades, b_grades, c_grades, d_grades,
  f_grades, a_grades + b_grades + c_grades + d_grades + f_grades AS graded,
  4 * a_grades + 3 * b_grades + 2 * c_grades + d_grades AS points,
  CASE WHEN a_grades + b_grades + c_grades + d_grades + f_grades > 0
       THEN (4 * a_grades + 3 * b_grades + 2 * c_grades + d_grades)
            / (a_grades + b_grades + c_grades + d_grades + f_grades) END AS gpa
FROM filled WHERE course_listing IS NOT NULL AND professor IS NOT NULL
  AND course_listing NOT IN (SELECT t FROM tokens)
  AND nullif(regexp_extract(course_listing, '^[A-Z]{3,4}'), '') IS NOT NULL"""

ORACLES.update({
    "gpa_by_year": GPA_BY_YEAR_SQL,
    "clean_measures": CLEAN_MEASURES_SQL,
    "grade_rollup": GRADE_ROLLUP_SQL,
    "survey_rollup": SURVEY_ROLLUP_SQL,
    "drop_unkeyed": DROP_UNKEYED_SQL,
    "normalize_names": NORMALIZE_NAMES_SQL,
    "parse_percents": PARSE_PERCENTS_SQL,
    "format_metrics": FORMAT_METRICS_SQL,
    "parse_display": PARSE_DISPLAY_SQL,
    "course_leaderboard": COURSE_LEADERBOARD_SQL,
    "ungraded_divider": UNGRADED_DIVIDER_SQL,
    "department_view": DEPARTMENT_VIEW_SQL,
    "latest_export": LATEST_EXPORT_SQL,
    "extract_names": EXTRACT_NAMES_SQL,
})


_WS = r"[\s\p{Z}\x{85}\x{0b}\x{1c}-\x{1f}]"
READ_ROSTER_SQL = fr"""SELECT row_number() OVER (ORDER BY seq) AS position, name FROM (
  SELECT seq, regexp_replace(line, '^{_WS}+|{_WS}+$', '', 'g') AS name FROM roster_lines)
WHERE name <> ''"""
DROP_PLACEHOLDERS_SQL = ("SELECT * FROM (" + EXTRACT_NAMES_SQL + ") WHERE name NOT IN ('(All)', 'Null')")
DISTINCT_NAMES_SQL = ("SELECT row_number() OVER (ORDER BY min(struct_pack(p := page_id, q := position))) "
                      "AS position, name FROM (" + DROP_PLACEHOLDERS_SQL + ") GROUP BY name")

_VIEWS = _DISPLAY + """,
rows_ AS (
  SELECT s.department, coalesce(printf('%.2f', d.gpa), 'N/A') AS department_gpa, s.course,
    c.title AS course_name, coalesce(printf('%.2f', c.gpa), 'N/A') AS historic_gpa,
    c.gpa_tier AS course_stats_rank, coalesce(printf('%.1f%%', c.survey), 'N/A') AS course_spot_score,
    c.survey_tier AS course_spot_rank, s.instructor, s.overall_gpa, t.gpa_tier AS stats_rank,
    s.spot_score, t.survey_tier AS spot_rank, s.total_graded, s.a_pct, s.b_pct, b.position
  FROM shown s JOIN tiered t USING (department, course, instructor)
  JOIN board b USING (department, course, instructor)
  JOIN ctiered c USING (department, course) LEFT JOIN dgpa d USING (department)),
divider AS (
  SELECT department, course, min(position) AS position FROM rows_ r WHERE overall_gpa = 'N/A'
    AND EXISTS (SELECT 1 FROM rows_ g WHERE g.department = r.department AND g.course = r.course
                AND g.overall_gpa <> 'N/A') GROUP BY ALL),
people AS (
  SELECT instructor, coalesce(printf('%.1f%%', survey), 'N/A') AS global_spot,
    """ + _tier("survey", "") + """ AS global_rank FROM isv)
"""
TIER_LABELS_SQL = _VIEWS + """SELECT department, course, instructor,
  CASE WHEN stats_rank IN ('A', 'Excellent') THEN 'A' WHEN stats_rank IN ('B', 'Good') THEN 'B'
       WHEN stats_rank IN ('C', 'Needs Improvement') THEN 'C' ELSE 'NA' END AS gpa_badge,
  CASE WHEN stats_rank IN ('A', 'Excellent', 'B', 'Good', 'C', 'Needs Improvement')
       THEN 'Rank: ' || stats_rank ELSE 'Rank N/A' END AS gpa_badge_text,
  CASE WHEN spot_rank IN ('A', 'Excellent') THEN 'A' WHEN spot_rank IN ('B', 'Good') THEN 'B'
       WHEN spot_rank IN ('C', 'Needs Improvement') THEN 'C' ELSE 'NA' END AS spot_badge,
  CASE WHEN spot_rank IN ('A', 'Excellent', 'B', 'Good', 'C', 'Needs Improvement')
       THEN 'Rank: ' || spot_rank ELSE 'Rank N/A' END AS spot_badge_text
FROM rows_"""
COURSE_VIEW_SQL = _VIEWS + """SELECT r.department, r.course, course_name, historic_gpa,
  course_stats_rank, course_spot_score, course_spot_rank, r.position, instructor, overall_gpa,
  stats_rank, spot_score, spot_rank, total_graded, a_pct, b_pct,
  coalesce(r.position = d.position, false) AS divider
FROM rows_ r LEFT JOIN divider d USING (department, course)"""
INSTRUCTOR_VIEW_SQL = _VIEWS + """SELECT r.instructor, coalesce(p.global_spot, 'N/A') AS global_spot,
  coalesce(p.global_rank, 'N/A') AS global_rank,
  row_number() OVER (PARTITION BY r.instructor ORDER BY k.department_position, k.course_position) AS position,
  r.department, r.course, course_name, overall_gpa, stats_rank, spot_score, spot_rank,
  total_graded, a_pct, b_pct
FROM rows_ r JOIN hkeys k USING (department, course, instructor)
LEFT JOIN people p USING (instructor)"""
PAGE_METADATA_SQL = _BASE + """
SELECT 'department' AS page_type, department AS key,
  'State U ' || department || ' Classes | Course Stats' AS title,
  'Historic GPA and survey ratings for State U''s ' || department || ' department.' AS description
FROM (SELECT DISTINCT department FROM hkeys)
UNION ALL
SELECT 'course', course, 'State U ' || course || CASE WHEN title <> '' THEN ' - ' || title ELSE '' END
  || ' | Course Stats', 'Average historic GPA and professor ratings for ' || course || ' at State University.'
FROM mcourses
UNION ALL
SELECT 'instructor', instructor, instructor || ' - State U Ratings | Course Stats',
  'View GPA and survey score distributions for courses taught by ' || instructor || ' at State U.'
FROM (SELECT DISTINCT instructor FROM hkeys)"""
SEARCH_INDEX_SQL = _BASE + """,
entries AS (
  SELECT department_position AS dp, 0 AS cp, 0 AS sub, '' AS name, 'Department' AS type,
    department AS text, department AS id, NULL::VARCHAR AS department
  FROM (SELECT DISTINCT department, department_position FROM hkeys)
  UNION ALL
  SELECT k.department_position, k.course_position, 1, '', 'Course Code',
    CASE WHEN m.title <> '' THEN k.course || ' - ' || m.title ELSE k.course END, k.course, k.department
  FROM (SELECT DISTINCT department, course, department_position, course_position FROM hkeys) k
  JOIN mcourses m USING (department, course)
  UNION ALL
  SELECT k.department_position, k.course_position, 2, '', 'Course Name',
    m.title || ' (' || k.course || ')', k.course, k.department
  FROM (SELECT DISTINCT department, course, department_position, course_position FROM hkeys) k
  JOIN mcourses m USING (department, course) WHERE m.title <> ''
  UNION ALL
  SELECT 1000000000 + min(department_position * 1000000 + course_position), 0, 3, instructor,
    'Instructor', instructor, instructor, NULL
  FROM hkeys GROUP BY instructor)
SELECT row_number() OVER (ORDER BY dp, cp, sub, name) AS position, type, text, id, department
FROM entries"""
SITEMAP_URLS_SQL = _BASE + """,
urls AS (
  SELECT 0 AS g, 0 AS dp, 0 AS cp, '' AS name, 'https://grades.example.edu/' AS loc
  UNION ALL
  SELECT 1, department_position, 0, '', 'https://grades.example.edu/?dept=' || department
  FROM (SELECT DISTINCT department, department_position FROM hkeys)
  UNION ALL
  SELECT 1, department_position, course_position, '',
    'https://grades.example.edu/?course=' || replace(course, ' ', '')
  FROM (SELECT DISTINCT course, department_position, course_position FROM hkeys)
  UNION ALL
  SELECT 2, 0, 0, instructor, 'https://grades.example.edu/?prof=' ||
    replace(replace(replace(replace(url_encode(instructor), '%20', '+'), '%7E', '~'), '%2F', '%2F'), '*', '%2A')
  FROM isv)
SELECT row_number() OVER (ORDER BY g, dp, cp, name) AS position, loc FROM urls"""

ORACLES.update({
    "read_roster": READ_ROSTER_SQL,
    "drop_placeholders": DROP_PLACEHOLDERS_SQL,
    "distinct_names": DISTINCT_NAMES_SQL,
    "tier_labels": TIER_LABELS_SQL,
    "course_view": COURSE_VIEW_SQL,
    "instructor_view": INSTRUCTOR_VIEW_SQL,
    "page_metadata": PAGE_METADATA_SQL,
    "search_index": SEARCH_INDEX_SQL,
    "sitemap_urls": SITEMAP_URLS_SQL,
})


HOT_COURSE_REPORT_SQL = _BASE + """,
raw AS (
  SELECT course_listing AS course, professor AS instructor, 1 AS g, 0 AS s FROM grade_measures
  UNION ALL SELECT r.subject_catalog, n.instructor, 0, 1 FROM survey_rows r JOIN scored n USING (seq)),
levels AS (
  SELECT 'course_instructor' AS level, course, instructor, g, s FROM raw
  UNION ALL SELECT 'course', course, NULL, g, s FROM raw
  UNION ALL SELECT 'instructor', NULL, instructor, g, s FROM raw)
SELECT level, course, instructor, sum(g) AS grade_rows, sum(s) AS survey_rows,
  sum(g) / nullif((SELECT count(*) FROM grade_measures), 0) AS grade_share,
  sum(s) / nullif((SELECT count(*) FROM survey_rows), 0) AS survey_share
FROM levels GROUP BY ALL"""
AUDIT_EXPORTS_SQL = _BASE + """,
kept AS (SELECT academic_year, course_listing, measure_names, professor, seq AS kept_seq,
           value AS kept_value FROM dedup),
judged AS (
  SELECT r.seq, c.seq IS NULL AS missing, k.kept_seq, c.value, k.kept_value, r.course_listing,
    r.professor, r.measure_names
  FROM grade_measures r LEFT JOIN clean c USING (seq)
  LEFT JOIN kept k ON c.academic_year IS NOT DISTINCT FROM k.academic_year
    AND c.course_listing IS NOT DISTINCT FROM k.course_listing
    AND c.measure_names IS NOT DISTINCT FROM k.measure_names
    AND c.professor IS NOT DISTINCT FROM k.professor AND c.seq IS NOT NULL)
SELECT 'grades' AS source, seq,
  CASE WHEN missing THEN 'missing value'
       WHEN kept_seq <> seq AND value IS NOT DISTINCT FROM kept_value THEN 'repeat'
       WHEN kept_seq <> seq THEN 'conflict'
       WHEN course_listing IS NULL OR professor IS NULL OR course_listing IN (SELECT t FROM tokens)
         OR NOT regexp_matches(course_listing, '^[A-Z]{3}') THEN 'no key'
       WHEN value IS NULL AND measure_names IN ('A Grades', 'B Grades', 'C Grades', 'D Grades', 'F Grades')
         THEN 'not a number' END AS reason,
  CASE WHEN kept_seq <> seq THEN kept_seq END AS kept_seq
FROM judged WHERE reason IS NOT NULL
UNION ALL
SELECT 'surveys', seq, CASE WHEN course IS NULL OR department IS NULL THEN 'no key'
  ELSE 'no rating' END, NULL
FROM scored JOIN share_text USING (seq)
WHERE course IS NULL OR department IS NULL OR NOT coalesce(list_bool_or(list_transform(s, lambda x:
  coalesce(regexp_full_match(x, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?'), false))), false)"""
MATCH_INSTRUCTORS_SQL = _BASE + """,
names AS (
  SELECT n, list_sort(list_filter(regexp_split_to_array(lower(n), '[\\s\\p{Z},.]+'),
                                  lambda w: w <> '')) AS words
  FROM (SELECT instructor_name AS n FROM survey_rows UNION SELECT instructor FROM icg)
  WHERE n NOT IN (SELECT t FROM tokens))
SELECT s.course, r.instructor_name AS survey_name, g.instructor AS grade_name, count(*) AS n_rows
FROM scored s JOIN survey_rows r USING (seq) JOIN names a ON a.n = r.instructor_name
JOIN icg g ON g.course = s.course JOIN names b ON b.n = g.instructor AND a.words = b.words
WHERE s.department IS NOT NULL AND len(a.words) > 0 AND NOT EXISTS (
  SELECT 1 FROM icg o WHERE o.course = s.course AND o.instructor = s.instructor)
GROUP BY ALL"""

ORACLES.update({
    "hot_course_report": HOT_COURSE_REPORT_SQL,
    "audit_exports": AUDIT_EXPORTS_SQL,
    "match_instructors": MATCH_INSTRUCTORS_SQL,
})


DFW_RATES_SQL = _BASE + """,
left_early AS (
  SELECT course_listing AS course, professor AS instructor, sum(coalesce(value, 0)) AS n
  FROM dedup WHERE measure_names = 'Withdrawals' GROUP BY ALL),
students AS (
  SELECT icg.*, coalesce(n, 0) AS withdrawals, graded + coalesce(n, 0) AS students
  FROM icg LEFT JOIN left_early USING (course, instructor))
SELECT department, course, instructor, withdrawals, students,
  CASE WHEN students > 0 THEN (d_grades + f_grades + withdrawals) / students END AS dfw_share,
  CASE WHEN sum(students) OVER c > 0
       THEN sum(d_grades + f_grades + withdrawals) OVER c / sum(students) OVER c END AS course_dfw_share
FROM students WINDOW c AS (PARTITION BY department, course)"""

# Running totals over each department's courses and each course's instructors.
HIDE_SMALL_GROUPS_SQL = _BASE + """,
departments AS (SELECT *, graded < 10 AS hidden FROM dgpa WHERE graded > 0),
courses AS (
  SELECT c.*, c.graded < 10 OR coalesce(d.hidden, true)
    OR coalesce(sum(c.graded) OVER (PARTITION BY c.department ORDER BY c.graded, c.course
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) < 10, false) AS hidden
  FROM cgpa c LEFT JOIN departments d USING (department) WHERE c.graded > 0),
people AS (
  SELECT i.*, i.graded < 10 OR coalesce(c.hidden, true)
    OR coalesce(sum(i.graded) OVER (PARTITION BY i.department, i.course ORDER BY i.graded, i.instructor
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) < 10, false) AS hidden
  FROM icg i LEFT JOIN courses c USING (department, course) WHERE i.graded > 0),
levels AS (
  SELECT 'department' AS level, department, NULL AS course, NULL AS instructor, hidden, graded, gpa FROM departments
  UNION ALL SELECT 'course', department, course, NULL, hidden, graded, gpa FROM courses
  UNION ALL SELECT 'offering', department, course, instructor, hidden, graded, gpa FROM people)
SELECT * REPLACE (CASE WHEN NOT hidden THEN graded END AS graded, CASE WHEN NOT hidden THEN gpa END AS gpa)
FROM levels"""

ORACLES.update({"dfw_rates": DFW_RATES_SQL, "hide_small_groups": HIDE_SMALL_GROUPS_SQL})
