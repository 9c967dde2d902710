"""Cases that single operators once judged differently from their rules. Inputs are made up."""

import corpus_pipeline
from gradewise.llm.jobs import PAGE_RULES
from gradewise.llm.language import identify_language, train
from gradewise.llm.urls import judge_pages


def test_a_page_is_judged_alike_with_and_without_links(spark):
    alone = [(1, "http://x.net", ""), (2, "http://x.org/fr", ""), (3, "http://x.com", None)]
    linked = [*alone, (4, "http://y.com/", '<link rel="canonical" href="http://x.net">')]
    for rows in (alone, linked):
        got = judge_pages(spark.createDataFrame(rows, "page_id int, url string, html string"),
                          PAGE_RULES).collect()
        assert {(r.rule, r.verdict) for r in got if r.page_id == 1} == {(None, "block")}
        assert {r.verdict for r in got if r.page_id in (2, 3)} == {"allow"}
    assert {r.verdict for r in got if r.page_id == 4} == {"block"}


def test_numbers_are_no_letters(table):
    rows = [(i, f"some words here {i}", "en") for i in range(20)]
    model = train(table(rows))
    got = identify_language(table([(1, "² ½ ①"), (2, "② a")]), model).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {1: "und", 2: "en"}


def test_columns_of_documents_come_back_whatever_their_names(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 7, 8), (2, "a b c d e f", 9, 10)],
                                 "doc_id int, text string, _row int, row int")
    kept = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    assert [tuple(r) for r in kept] == [(1, "a b c d e f", 7, 8)]
