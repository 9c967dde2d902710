"""Builds from raw export files, and differences between saved catalogs."""

import random

import pytest
from brute import detect, kept_rows

from gradewise import jobs
from gradewise.plans.catalog import Catalog, saved_catalog, store_catalog
from gradewise.plans.changes import changed_values
from gradewise.session import fresh_dir
from gradewise.sources.export_files import KINDS, MasterExports, cut_records
from gradewise.sources.tables import SCHEMAS, empty_table, read_table


def plain_tables(files):
    """The grade and survey rows of export files, in order, and the files that have none."""
    found, left_out = {kind: [] for kind in KINDS}, set()
    for f in sorted(files, key=lambda f: f.file_id):
        encoding, _, records = detect(bytes(f.content))
        header, rows = kept_rows(records) if encoding else ([], [])
        names = [h.strip() for h in header]
        columns = KINDS.get(f.kind, {})
        if not columns or not set(columns) <= set(names):
            left_out.add(f.path)
            continue
        found[f.kind] += [tuple(r[names.index(c)] for c in columns) for r in rows]
    return found, left_out


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_export_files_hold_the_expected_rows(spark, data_root, which):
    files = read_table(spark, str(data_root / which), "export_files")
    wanted, left_out = plain_tables(files.collect())
    exports = MasterExports(files, chunk_bytes=5000)
    for kind, table in (("grades", exports.grade_measures), ("surveys", exports.survey_rows)):
        got = sorted(table.collect())
        assert [tuple(r)[1:] for r in got] == wanted[kind] and len({r.seq for r in got}) == len(got)
    assert {r.path for r in exports.left_out.collect()} == left_out != set()


def test_files_that_cannot_be_used_are_listed(spark):
    header = "Academic Year,Course Listing,Professor,Measure Names,Measure Values"
    contents = [("grades", f'{header}\n1,"a\nb",c,d,"5""\n', "utf-8"), ("grades", "no table", "utf-8"),
                ("grades", header.replace("Professor", "Teacher") + "\n1,2,3,4,5", "utf-16"),
                ("other", header, "utf-8"), ("surveys", "", "utf-8")]
    files = spark.createDataFrame(
        [(i, f"f{i}", kind, bytearray(text, code)) for i, (kind, text, code) in enumerate(contents)],
        SCHEMAS["export_files"])
    exports = MasterExports(files)
    assert [tuple(r)[1:] for r in exports.grade_measures.collect()] == [("1", "a\nb", "c", "d", '5"\n')]
    assert {r.file_id: r.reason for r in exports.left_out.collect()} == {
        1: "no table in any known encoding", 2: "no column Professor", 3: "unknown kind",
        4: "no table in any known encoding"}
    assert MasterExports(empty_table(spark, "export_files")).survey_rows.count() == 0


def test_cuts_never_fall_inside_a_quoted_field():
    pick = random.Random(5)
    for _ in range(300):
        fields = ['"a\n""b"', "x", '5" y', '"\r\n,"', '""', "", "\n", "\r\n", ","]
        data = "".join(pick.choice(fields) + pick.choice(",\n") for _ in range(30)).encode()
        size = pick.randint(0, 40)
        parts = list(cut_records(data, b",", 0, size))
        assert b"".join(data[a:b] for a, b in parts) == data
        text = data.decode()
        _, _, whole = detect(b"h,h\n" + data)
        pieces = [r for a, b in parts for r in detect(b"h,h\n" + data[a:b])[2][1:]]
        assert pieces == whole[1:], text


def test_build_from_exports_equals_a_build_on_their_rows(spark, sf001, tmp_path):
    exports = MasterExports(read_table(spark, sf001, "export_files"))
    wanted = Catalog(exports.grade_measures, exports.survey_rows).rows().collect()
    path = str(tmp_path / "catalog")
    got = jobs.build_from_exports(spark, sf001, path).collect()
    assert sorted(got) == sorted(wanted) and len(got) > 100
    assert saved_catalog(spark, f"{path}/tables").rows().count() == len(got)
    assert spark.read.parquet(f"{path}/left_out").count() == 1


def test_changes_equal_a_comparison_of_both_catalogs(spark, sf001):
    old_path, new_path = fresh_dir(spark, "old"), fresh_dir(spark, "new")
    got = sorted(map(repr, jobs.catalog_changes(spark, sf001, old_path, new_path).collect()))
    values = []
    for path in (old_path, new_path):
        found = {}
        for r in saved_catalog(spark, path).rows().collect():
            for key, fields in (((r.department, None, None), ["department_gpa"]),
                                ((r.department, r.course, None), [
                                    "course_name", "historic_gpa", "course_stats_rank",
                                    "course_spot_score", "course_spot_rank"]),
                                ((r.department, r.course, r.instructor), [
                                    "overall_gpa", "stats_rank", "spot_score", "spot_rank",
                                    "total_graded", "a_pct", "b_pct"])):
                found |= {(*key, f): r[f] for f in fields}
        values.append(found)
    old, new = values
    wanted = [(*k, old.get(k), new.get(k)) for k in old | new if old.get(k) != new.get(k)]
    assert len(got) == len(wanted) > 0
    rows = jobs.catalog_changes(spark, sf001, old_path, fresh_dir(spark, "again")).collect()
    assert sorted(map(repr, map(tuple, rows))) == sorted(map(repr, wanted))


def test_equal_catalogs_have_no_changes(spark, sf001):
    grades, surveys = (read_table(spark, sf001, t) for t in ("grade_measures", "survey_rows"))
    one = store_catalog(Catalog(grades, surveys), fresh_dir(spark, "one"))
    assert changed_values(one, one).count() == 0
    none = store_catalog(Catalog(*(empty_table(spark, t) for t in ("grade_measures", "survey_rows"))),
                         fresh_dir(spark, "none"))
    gone = changed_values(one, none)
    keys = one.keys.count(), one.course_keys.count(), one.merged_departments.count()
    assert gone.count() == 7 * keys[0] + 5 * keys[1] + keys[2]
    assert gone.where("new_value is not null or old_value is null").count() == 0
