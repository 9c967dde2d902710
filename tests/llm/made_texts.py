"""Texts invented for these tests, odd ones included, and plain statements of the word rules."""

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
VOCABULARY = [a + b for a in ("ba", "co", "di", "fu", "lé", "mo") for b in ("n", "ra", "st", "x")]


def prose(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(VOCABULARY) for _ in range(words))


def odd_texts() -> list[str | None]:
    return [None, "", " \n\t ", "one", "One", "a b c", "日本語 テスト 🎉", "x" * 5000,
            "no-break space stays inside words", "nul \x00 byte"]


def corpus() -> list[tuple[int, str | None]]:
    """Documents with exact and near copies, shared passages and odd texts."""
    texts: list[str | None] = odd_texts() + odd_texts()
    shared = prose(1, 30)
    for i in range(40):
        texts.append(f"{prose(100 + i, 20)}\n{shared}  {prose(200 + i, 5 + i)}")
    for i in range(12):
        words = prose(7, 120).split()
        words[i * 9] = f"changed{i}"
        texts.append(" ".join(words[:120 - i]))
    texts += [prose(9, 60)] * 5 + [prose(9, 60).upper(), prose(9, 60).replace(" ", "\n")]
    order = list(range(len(texts)))
    random.Random(3).shuffle(order)
    return [(place, text) for place, text in zip(order, texts)]
