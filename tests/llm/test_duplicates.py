"""Near-duplicate groups and repeated passages against plain comparisons of all pairs."""

import hashlib
from itertools import combinations

import numpy as np
import pytest
from made_texts import WORD, corpus, prose

import corpus_pipeline
from gradewise.llm import jaccard
from gradewise.llm.components import components
from gradewise.llm.jaccard import group_near_duplicates
from gradewise.llm.repeats import remove_repeats


def smallest_reachable(nodes, links):
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label


@pytest.mark.parametrize(("words", "share", "block_rows"), [(5, 80, 512), (4, 85, 3)])
def test_groups_equal_a_comparison_of_all_pairs(table, monkeypatch, words, share, block_rows):
    monkeypatch.setattr(jaccard, "_BLOCK_ROWS", block_rows)
    rows = corpus()
    # Long near copies, with edits that leave some pairs just under the limit.
    for i in range(14):
        long = prose(11, 2500).split()
        long[i * 7::160 - 8 * i] = ["edited"] * len(long[i * 7::160 - 8 * i])
        rows.append((1000 + i, " ".join(long)))
    sets = {}
    for key, text in rows:
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        own = WORD.findall(lowered)
        sets[key] = ({tuple(own[i:i + words]) for i in range(len(own) - words + 1)}
                     or ({tuple(own)} if own else set()))
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= share * len(sets[a] | sets[b])]
    expected = smallest_reachable(sets, links)
    got = {r.doc_id: r for r in group_near_duplicates(table(rows), words, share).collect()}
    assert {k: r.component_id for k, r in got.items()} == expected
    assert {k: r.n_shingles for k, r in got.items()} == {k: len(s) for k, s in sets.items()}


def test_removed_words_equal_a_search_of_all_windows(table):
    rows = corpus()
    first = {}
    for key, text in sorted(rows):
        own = WORD.findall(text or "")
        for i in range(len(own) - 12):
            first.setdefault(tuple(own[i:i + 13]), key)
    got = {r.doc_id: r for r in remove_repeats(table(rows)).collect()}
    assert len(got) == len(rows)
    for key, text in rows:
        own, gone = WORD.findall(text or ""), set()
        for i in range(len(own) - 12):
            if first[tuple(own[i:i + 13])] < key:
                gone |= set(range(i, i + 13))
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        assert (got[key].n_words, got[key].n_removed) == (len(own), len(gone))
        assert got[key].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()


def test_rows_without_or_with_repeated_ids_are_grouped_too(spark, table):
    text = prose(7, 120)
    near = text.rsplit(" ", 2)[0]
    rows = [(None, text), (5, text), (6, near), (None, prose(8, 50)), (9, prose(9, 50)),
            (9, prose(10, 50)), (None, ""), (None, None)]
    got = group_near_duplicates(table(rows)).where("doc_id in (5, 6)").collect()
    assert [r.component_id for r in got] == [5, 5]
    kept = corpus_pipeline.keep_one_of_each_group(spark, table(rows), "").collect()
    assert sorted((r.doc_id, r.text) for r in kept if r.doc_id) == sorted([rows[1], *rows[4:6]])
    assert {r.text for r in kept if not r.doc_id} == {rows[3][1], "", None}


def test_empty_tables(table):
    assert group_near_duplicates(table([]).where("false")).count() == 0
    assert remove_repeats(table([]).where("false")).count() == 0


def test_components_of_chains_stars_and_loops(spark):
    links = ([(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)]
             + [(200, 200), (300, None), (7, 6)])
    edges = spark.createDataFrame(links, "x bigint, y bigint")
    got = {r.node: r.component for r in components(edges, "x", "y").collect()}
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}


def test_sketches_never_differ_more_than_their_sets():
    rng = np.random.default_rng(5)
    for size in (0, 1, 63, 64, 65, 500, 3000):
        grams = rng.integers(0, 2**64, size, dtype=np.uint64)
        for kept, added in ((size, 0), (size * 9 // 10, size // 10), (size // 2, size), (0, 70)):
            other = np.append(grams[:kept], rng.integers(0, 2**64, added, dtype=np.uint64))
            a, b = jaccard._sketch(grams), jaccard._sketch(other)
            width = min(len(a), len(b))
            differing = np.bitwise_count(jaccard._folded([a], width) ^ jaccard._folded([b], width)).sum()
            assert differing <= size - kept + added
            assert differing > 0 or size - kept + added != 1
