"""Text jobs checked against plain-Python statements of their rules on whole tables."""

import pyarrow.parquet as pq
import pytest

from gradewise import jobs

import brute

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    return str(data_root / request.param)


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def test_dialects_and_rows(spark, folder):
    files = [f for f in table(folder, "landing_files") if f["path"].endswith(".csv")]
    want_dialect, want_rows = {}, {}
    for f in files:
        enc, sep, recs = brute.detect(f["content"])
        want_dialect[f["path"]] = (enc, sep, tuple(recs[0]) if recs else None)
        if recs:
            _, rows = brute.kept_rows(recs)
            for i, r in enumerate(rows, 1):
                want_rows[(f["path"], i)] = tuple(r)
    got = {r.path: (r.encoding, r.separator, tuple(r.header) if r.header is not None else None)
           for r in jobs.read_delimited(spark, folder).collect()}
    assert got == want_dialect
    got_rows = {(r.path, r.record): tuple(r.fields) for r in jobs.skip_bad_rows(spark, folder).collect()}
    assert got_rows == want_rows


def test_tagged_rows(spark, folder):
    files = {f["path"]: f for f in table(folder, "landing_files") if f["path"].endswith(".csv")}
    want = {}
    for path, f in files.items():
        _, _, recs = brute.detect(f["content"])
        if not recs:
            continue
        header, rows = brute.kept_rows(recs)
        names = [h.strip() for h in header]
        prof = f["folder"].rstrip("/").split("/")[-1]
        for i, r in enumerate(rows, 1):
            def pick(n):
                return r[names.index(n)] if n in names else None
            want[(path, i)] = (pick("Academic Year"), pick("Course Listing"), prof,
                               pick("Measure Names"), pick("Measure Values"))
    got = {(r.path, r.record): (r.academic_year, r.course_listing, r.professor, r.measure_names,
                                r.measure_values)
           for r in jobs.tag_exports(spark, folder).collect()}
    assert got == want


def test_response_outcomes(spark, folder):
    rows = sorted(table(folder, "fetch_responses"), key=lambda r: r["seq"])
    cut = {}
    for r in rows:
        if r["status"] == 200 and r["body"] is not None and "<html" in r["body"][:20].lower():
            cut.setdefault(r["batch_id"], r["seq"])
    want = {r["seq"]: brute.outcome(r["status"], r["body"],
                                    r["batch_id"] in cut and r["seq"] > cut[r["batch_id"]])
            for r in rows}
    got = {r.seq: r.outcome for r in jobs.classify_responses(spark, folder).collect()}
    assert got == want
    counts = {r.batch_id: (r.success, r.skipped, r.failed, r.stopped)
              for r in jobs.run_counts(spark, folder).collect()}
    for b, (s, k, f, stopped) in counts.items():
        outs = [want[r["seq"]] for r in rows if r["batch_id"] == b]
        assert (s, k, f, stopped) == (outs.count("success"), outs.count("skipped"),
                                      outs.count("failed"), "login" in outs)


def test_acquired_rows(spark, folder):
    rows = {r.seq: r for r in jobs.classify_responses(spark, folder).collect()}
    bodies = {r["seq"]: r for r in table(folder, "fetch_responses")}
    want = {}
    for seq, r in rows.items():
        if r.outcome != "success":
            continue
        recs = brute.records(bodies[seq]["body"], ",")
        header = recs[0]
        for i, rec in enumerate(recs[1:], 1):
            def pick(n):
                if n not in header or header.index(n) >= len(rec):
                    return None
                v = rec[header.index(n)]
                return None if v in brute.NA else v
            want[(seq, i)] = (pick("Academic Year"), pick("Course Listing"), r.instructor,
                              pick("Measure Names"), pick("Measure Values"))
    got = {(r.response_seq, r.record): (r.academic_year, r.course_listing, r.professor,
                                        r.measure_names, r.measure_values)
           for r in jobs.acquire_grades(spark, folder).collect()}
    assert got == want


def test_names_and_roster(spark, folder):
    pages = sorted(table(folder, "roster_pages"), key=lambda p: p["page_id"])
    want = {(p["page_id"], i): n for p in pages
            for i, n in enumerate(brute.names_of_page(p["html"]), 1)}
    got = {(r.page_id, r.position): r.name for r in jobs.extract_names(spark, folder).collect()}
    assert got == want
    order = []
    for key in sorted(want):
        n = want[key]
        if n not in ("(All)", "Null") and n not in order:
            order.append(n)
    got_roster = [r.name for r in sorted(jobs.build_roster(spark, folder).collect(),
                                         key=lambda r: r.position)]
    assert got_roster == order
    lines = sorted(table(folder, "roster_lines"), key=lambda r: r["seq"])
    kept = [ln["line"].strip() for ln in lines if ln["line"].strip()]
    got_lines = [r.name for r in sorted(jobs.read_roster(spark, folder).collect(),
                                        key=lambda r: r.position)]
    assert got_lines == kept


def test_comma_labels_match_a_plain_scan(spark, folder):
    import html as htmllib
    import re

    want = {}
    for p in table(folder, "roster_pages"):
        page = p["html"]
        start = page.find(">(All)<")
        if start < 0:
            continue
        after = page[page.find("</", start):]
        spans = [htmllib.unescape(s).strip()
                 for s in re.findall(r"<span[^>]*>([^<]*)</span>", after)]
        kept = [s for s in spans if s and "," in s and s != "(All)"]
        for i, s in enumerate(kept, 1):
            want[(p["page_id"], i)] = s
    got = {(r.page_id, r.position): r.name for r in jobs.keep_comma_names(spark, folder).collect()}
    assert got == want


def test_labelled_elements_match_a_tag_scan(spark, folder):
    """Every start tag with a non-empty aria-label or title is listed, with decoded values."""
    import html as htmllib
    import re
    from collections import Counter

    def attr(attrs, name):
        m = re.search(r'(?:^|\s)' + name + r'\s*=\s*"([^"]*)"', attrs)
        return htmllib.unescape(m.group(1)) if m else ""

    want = Counter()
    for p in table(folder, "roster_pages"):
        for tag, attrs in re.findall(r"<([A-Za-z][\w-]*)((?:\s[^>]*)?)>", p["html"]):
            aria, title = attr(attrs, "aria-label"), attr(attrs, "title")
            if aria or title:
                want[(p["page_id"], tag.lower(), aria, title)] += 1
    got = Counter((r.page_id, r.tag, r.aria, r.title)
                  for r in jobs.element_inventory(spark, folder).collect() if r.aria or r.title)
    assert got == want
