"""Exports round-trip, links parse like a URL library, search equals a plain scan."""

import json
from urllib.parse import parse_qsl

import pyarrow.parquet as pq
import pytest

from gradewise import jobs
from gradewise.plans import publish, search
from gradewise.session import fresh_dir
from gradewise.sources import catalog_json
from gradewise.sources.tables import schema_of

from oracle import rows_of_spark


@pytest.fixture(scope="module")
def stored(spark, sf001):
    return jobs.stored_catalog_of(spark, sf001)


def test_json_round_trip(spark, stored):
    out = fresh_dir(spark, "t-json")
    catalog_json.write_catalog(stored, out)
    doc = catalog_json.CatalogDocument.read(spark, out)
    cols = stored.rows().columns
    assert rows_of_spark(doc.flat(), cols) == rows_of_spark(stored.rows(), cols)
    sections = {(r.section, r.key): (r.value, r.rank, r.n_courses)
                for r in doc.sections().collect()}
    people = {r.instructor: (r.global_spot, r.spot_rank)
              for r in stored.instructor_display.collect()}
    assert {k: v[:2] for (s, k), v in sections.items() if s == "professors"} == people
    # Records parse as JSON and departments come back in catalog order.
    recs = catalog_json.read_records(spark, out).collect()
    assert all(json.loads(r.json) for r in recs)
    order = [r.department for r in sorted(
        catalog_json.department_order(doc.departments).collect(),
        key=lambda r: r.department_position)]
    keys = {r.department: r.department_position
            for r in stored.keys.select("department", "department_position").distinct().collect()}
    assert order == sorted(keys, key=keys.get)


def test_single_document_form(spark, tmp_path):
    doc = {"departments": {"ABC": {"department_gpa": "3.00", "courses": {
        "ABC 1": {"course_name": "", "historic_gpa": "3.00", "stats_rank": "N/A",
                  "spot_score": "N/A", "spot_rank": "N/A", "professors": {
                      "Ann Lee": {"overall_gpa": "3.00", "stats_rank": "N/A",
                                  "spot_score": "N/A", "spot_rank": "N/A",
                                  "total_graded": "2", "a_pct": "0.0%",
                                  "b_pct": "100.0%"}}}}}}}
    path = tmp_path / "doc.json"
    path.write_text(json.dumps(doc, indent=4))
    d = catalog_json.CatalogDocument.read(spark, str(path))
    assert [(r.section, r.key, r.n_courses) for r in d.sections().collect()] == [
        ("departments", "ABC", 1)]
    assert [r.instructor for r in d.flat().collect()] == ["Ann Lee"]


def test_sitemap_files_split_and_read_back(spark, stored):
    urls = publish.sitemap_urls(
        stored.course_keys.select("department", "department_position", "course",
                                  "course_position"),
        stored.instructors.select("instructor"), "https://x.example/?a=1&")
    out = fresh_dir(spark, "t-sitemap")
    publish.write_sitemap(urls, out, limit=100)
    back = publish.read_sitemap(spark, out, limit=100).collect()
    want = {r.position: r.loc for r in urls.collect()}
    assert {r.position: r.loc for r in back} == want
    assert sorted(want) == list(range(1, len(want) + 1))
    per_file = {}
    for r in back:
        per_file.setdefault(r.file_number, []).append(r.position)
    assert [len(per_file[i]) for i in range(1, len(per_file))] == [100] * (len(per_file) - 1)
    assert all(max(per_file[i]) < min(per_file[i + 1]) for i in range(1, len(per_file)))
    raw = open(next(p for p in __import__("glob").glob(f"{out}/*/*.xml"))).read()
    assert raw.startswith('<?xml version="1.0" encoding="UTF-8"?>')
    assert 'xmlns="http://www.sitemaps.org/schemas/sitemap/0.9"' in raw
    assert "&amp;" in raw and "<changefreq>weekly</changefreq>" in raw


def test_parse_links_like_a_url_library(spark, sf001):
    urls = {r["url"] for r in pq.read_table(f"{sf001}/site_links.parquet").to_pylist()}
    want = {}
    for u in urls:
        query = u.split("#", 1)[0]
        query = query.split("?", 1)[1] if "?" in query else ""
        pairs = parse_qsl(query, keep_blank_values=True, errors="replace")
        first = {}
        for n, v in pairs:
            first.setdefault(n, v)
        kind = next((k for k in ("prof", "course", "dept") if k in first), None)
        want[u] = (kind, first.get(kind) if kind else None)
    got = {r.url: (r.kind, r.key) for r in jobs.parse_links(spark, sf001).collect()}
    assert got == want


def test_search_equals_a_plain_scan(spark, stored):
    index = sorted(search.search_index(stored).collect(), key=lambda r: r.position)
    assert [r.position for r in index] == list(range(1, len(index) + 1))
    # Typed texts made up for the test: padded, mixed case, one character, '%', 'ß'.
    typed = ["  rjtt ", "a", "Lab", "%", "ß", "3704", "iNtRo", "zz", "e", "ar"]
    terms = spark.createDataFrame([(1, None, t) for t in typed], schema_of("search_terms"))
    got = {}
    for r in search.search_catalog(search.search_index(stored), terms).collect():
        got.setdefault(r.search_text, set()).add(r.position)
    want = {}
    for t in typed:
        q = t.strip().upper()
        if len(q.encode("utf-16-le")) // 2 < 2:
            continue
        hits = {e.position for e in index if q in e.text.upper()}
        if hits:
            want[t] = hits
    assert got == want
    top = search.search_top_k(search.search_catalog(search.search_index(stored), terms))
    for t, hits in want.items():
        ranks = sorted((r.rank, r.position) for r in top.collect() if r.search_text == t)
        assert [p for _, p in ranks] == sorted(hits)[:8]


# A made-up filter page: a toolbar button, an '(All)' entry, option labels in both name
# forms, a tooltip with a long text and a line break, and an entity.
PAGE = """<html><body>
<div role="button" aria-label="Undo" title="Undo"></div>
<h3 title="Instructor Name">Instructor Name</h3>
<span class="x">Before, Ignored</span>
<div class="facet"><a class="FIText" title="(All)">(All)</a></div>
<div class="tab-tv-node"><span>Lee, Ann</span></div>
<div role="checkbox"><span>Kim &amp; Co, Bo</span></div>
<span>Ng, Ed</span><span>Plain Name</span><span>   </span>
<div title="tip">A short tip
that wraps and then goes on for well over sixty characters in total</div>
</body></html>"""


def test_links_encode_like_a_url_library(spark, sf001):
    from urllib.parse import quote, quote_plus

    base, export = "https://x.example/", "https://e.example/x.csv"
    got = {(r.kind, r.key): r.url for r in jobs.build_links(spark, sf001, base, export).collect()}
    lines = pq.read_table(f"{sf001}/roster_lines.parquet").to_pylist()
    for ln in lines:
        name = ln["line"].strip()
        if name:
            assert got[("export", name)] == f"{export}?Instructor%20Name={quote(name, safe='/')}"
    for (kind, key), url in got.items():
        if kind == "instructor":
            assert url == f"{base}?prof={quote_plus(key)}"
        elif kind == "course":
            assert url == f"{base}?course={key.replace(' ', '')}"
        elif kind == "department":
            assert url == f"{base}?dept={key}"
    # Made-up names with every character the two encodings treat differently.
    odd = spark.createDataFrame([("A*B~C/D&E é+F G",)], "name STRING")
    from gradewise.functions.urls import form_encode, path_encode
    row = odd.select(path_encode("name").alias("p"), form_encode("name").alias("f")).first()
    assert row.p == quote("A*B~C/D&E é+F G", safe="/")
    assert row.f == quote_plus("A*B~C/D&E é+F G")


def test_resolve_links_by_plain_lookup(spark, sf001):
    keys = jobs.catalog_of(spark, sf001).keys.collect()
    people = {k.instructor for k in keys}
    depts = {k.department for k in keys}
    courses = {}
    for k in keys:
        courses.setdefault(k.course.replace(" ", ""), set()).add((k.department, k.course))
    want = set()
    for r in jobs.parse_links(spark, sf001).collect():
        if r.kind == "prof" and r.key in people:
            want.add((r.url, r.kind, None, None, r.key))
        elif r.kind == "course":
            for d, c in courses.get(r.key, ()):
                want.add((r.url, r.kind, d, c, None))
        elif r.kind == "dept" and r.key in depts:
            want.add((r.url, r.kind, r.key, None, None))
    got = [tuple(r) for r in jobs.resolve_links(spark, sf001)
           .select("url", "kind", "department", "course", "instructor").collect()]
    assert len(got) == len(set(got))
    assert set(got) == want
