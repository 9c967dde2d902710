"""Token alignment against a plain walk over the tokens of every text."""

import os
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from made_texts import corpus, prose
from tokenizers import Tokenizer

from gradewise.llm.alignment import BYTE_FILE, PIECE_FILE, align_texts, closing, score_links


@pytest.fixture(scope="module")
def tokens():
    """Makes the (id, bytes) tokens of both tokenizers, each by its own library."""
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, BYTE_FILE))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, PIECE_FILE))

    def piece(i):
        name = b.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if b.is_byte(i) else name.replace("▁", " ").encode()

    def own(text):
        whole = (" " + text).encode()
        coded = a.encode(" " + text, add_special_tokens=False)
        # Offsets count characters; the bytes of a split character are shared out in order.
        left, sized = whole, []
        for i, name in zip(coded.ids, coded.tokens):
            sized.append((i, left[:len(name)]))
            left = left[len(name):]
        return sized, [(i, piece(i)) for i in b.encode(text)], whole

    return own


def expected(texts, tokens):
    rows = []
    for text in texts:
        groups = []
        if text:
            a, b, whole = tokens(text)
            if b"".join(t for _, t in b) == whole:
                i = j = at_a = at_b = 0
                own_a, own_b = [], []
                while i < len(a) or j < len(b):
                    if at_a <= at_b:
                        own_a.append(a[i][0])
                        at_a += len(a[i][1])
                        i += 1
                    else:
                        own_b.append(b[j][0])
                        at_b += len(b[j][1])
                        j += 1
                    if at_a == at_b:
                        groups.append((own_a, own_b))
                        own_a, own_b = [], []
        rows.append(groups)
    links = [Counter((x, y) for a, b in groups for x in a for y in b) for groups in rows]
    held = Counter(pair for row in links for pair in row)
    top = {}
    for (x, _), n in held.items():
        top[x] = max(top.get(x, 0), n)
    return [(
        sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), sum(row.values()),
        ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups),
        sum(n for p, n in row.items() if held[p] == top[p[0]]),
        sum(n * held[p] for p, n in row.items())) for groups, row in zip(rows, links)]


def test_alignment_equals_a_walk_over_all_tokens(table, tokens):
    texts = [t for _, t in corpus()] + [
        "a▁b", "<s> text </s> <|endoftext|>", "  two  spaces \n\n and\ttabs ", "ﬁ é 🎉🎉 x",
        prose(3, 900), prose(3, 900) + " 日本語テスト" * 40, "y " * 700, "don't we'll I'd"]
    rows = list(enumerate(texts))
    wanted = dict(zip(range(len(texts)), expected(texts, tokens)))
    aligned = align_texts(table(rows), chunk_chars=500)
    got = score_links(aligned).collect()
    assert len(got) == len(rows)
    for r in got:
        assert tuple(r)[1:] == wanted[r.doc_id], texts[r.doc_id]


def test_repeated_and_missing_ids_and_empty_tables(table):
    text = prose(5, 300)
    rows = [(None, text), (None, text), (4, text), (4, "short"), (4, None)]
    got = score_links(align_texts(table(rows), chunk_chars=400)).collect()
    assert sorted((r.doc_id or 0, r.n_a > 0) for r in got) == [
        (0, True), (0, True), (4, False), (4, True), (4, True)]
    assert len({r.count_sum for r in got if r.n_a > 100}) == 1
    assert score_links(align_texts(table([]))).count() == 0


def test_fragments_of_any_stretches_join_to_the_whole():
    pick = np.random.default_rng(4)
    for _ in range(50):
        a, b = (np.unique(np.append(pick.integers(1, 200, 60), 200)) for _ in range(2))
        whole = closing(a, b)
        cuts = [0, *np.sort(pick.integers(0, 201, 5)), 200]
        parts = [closing(*(t[(t > x) & (t <= y)] for t in (a, b)))
                 for x, y in zip(cuts[:-1], cuts[1:])]
        for side in (0, 1):
            assert np.concatenate([p[side] for p in parts]).tolist() == whole[side].tolist()
