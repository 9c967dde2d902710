"""Finding benchmark items in texts, small edits included.

An item may differ from its copy by a budget of edits. Cut into one piece more than the budget,
at least one piece of any such copy is unchanged. So an automaton of all pieces reads each text
once, and only around exact piece hits is the edit distance computed, by the bit-parallel
recurrence of Myers that handles a whole column of the distance table with a few integer
operations.
"""

from __future__ import annotations

import math
from collections import defaultdict

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def normal(text: str | None) -> str:
    """Lower case, single spaces, and a space at both ends so that matches keep word edges."""
    words = (text or "").lower().split()
    return f" {' '.join(words)} " if words else ""


#: Shorter items occur in texts that have nothing to do with them.
LEAST_WORDS = 5


class Item:
    """One benchmark item: its edit budget, its pieces and its distance function."""

    def __init__(self, item_id: int | None, text: str, edit_rate: float):
        self.item_id, self.text = item_id, text
        self.budget = int(len(text) * edit_rate)
        self.longest = (len(text) + self.budget if len(text.split()) < LEAST_WORDS
                        else math.inf)  # the longest text that the item can count in
        cuts = [i * len(text) // (self.budget + 1) for i in range(self.budget + 2)]
        self.pieces = [(a, text[a:b]) for a, b in zip(cuts, cuts[1:])]
        self.masks: dict[str, int] = defaultdict(int)
        for i, char in enumerate(text):
            self.masks[char] |= 1 << i

    def distance(self, text: str) -> int:
        """The least edit distance between the item and any part of ``text``."""
        full, last = (1 << len(self.text)) - 1, 1 << (len(self.text) - 1)
        up, down, score = full, 0, len(self.text)
        best = score
        for char in text:
            same = self.masks.get(char, 0)
            level = (((same & up) + up) ^ up) | same | down
            rise = down | (full & ~(level | up))
            fall = up & level
            if rise & last:
                score += 1
            elif fall & last:
                score -= 1
                best = min(best, score)
            rise, fall = rise << 1 & full, fall << 1 & full
            vertical = same | down
            up = fall | (full & ~(vertical | rise))
            down = rise & vertical
        return best


class Searcher:
    """All items of one block, searched together."""

    def __init__(self, items: list[Item]):
        self.items = items
        places = defaultdict(list)
        for i, item in enumerate(items):
            for offset, piece in item.pieces:
                places[piece].append((i, offset))
        self.automaton = ahocorasick.Automaton()
        for piece, where in places.items():
            self.automaton.add_word(piece, (len(piece), where))
        self.automaton.make_automaton()

    def search(self, text: str) -> list[tuple[int | None, int]]:
        """``(item_id, distance)`` of the items within their budget, each once."""
        spans: dict[int, list[list[int]]] = defaultdict(list)
        for end, (length, where) in self.automaton.iter(text):
            for i, offset in where:
                item = self.items[i]
                if len(text) > item.longest:
                    continue
                start = max(end + 1 - length - offset - item.budget, 0)
                stop = start + len(item.text) + 2 * item.budget
                own = spans[i]
                if own and own[-1][0] <= start <= own[-1][1]:
                    own[-1][1] = max(own[-1][1], stop)
                else:
                    own.append([start, stop])
        found = []
        for i, own in spans.items():
            item = self.items[i]
            best = min(item.distance(text[a:b]) for a, b in own)
            if best <= item.budget:
                found.append((item.item_id, best))
        return found


def benchmark_blocks(benchmark: DataFrame, edit_rate: float,
                     block_chars: int) -> list[list[tuple[int, str]]]:
    """The items with words, in blocks of at most ``block_chars`` characters (or one item)."""
    blocks, size = [], block_chars
    for row in benchmark.select("item_id", "text").toLocalIterator():
        text = normal(row.text)
        if not text:
            continue
        if size + len(text) > block_chars:
            blocks.append([])
            size = 0
        blocks[-1].append((row.item_id, text))
        size += len(text)
    return blocks


def leaked_items(text: Column | str, benchmark: DataFrame, edit_rate: float = 0.06,
                 block_chars: int = 2_000_000) -> Column:
    """The benchmark items in a text column: ``array<struct<item_id, distance>>``.

    An item counts when some part of the text is within ``edit_rate`` edits per character of it,
    after lower-casing and joining words by single spaces. An item of fewer than ``LEAST_WORDS``
    words counts only in a text that holds nothing else. Null or empty texts and items match
    nothing. The benchmark is the query set: it is read block by block, and every block gets an
    automaton of its own, so the memory of a task depends on ``block_chars`` alone.
    """

    def searching(block: list[tuple[int, str]]) -> Column:
        made: list[Searcher] = []

        def search(texts: pa.Array) -> pa.Array:
            if not made:
                made.append(Searcher([Item(i, t, edit_rate) for i, t in block]))
            out = [[{"item_id": i, "distance": d} for i, d in made[0].search(normal(t.as_py()))]
                   for t in texts]
            return pa.array(out, pa.list_(pa.struct(
                [("item_id", pa.int64()), ("distance", pa.int32())])))

        return F.arrow_udf(search, "array<struct<item_id: bigint, distance: int>>")(text)

    found = [searching(b) for b in benchmark_blocks(benchmark, edit_rate, block_chars)]
    none = F.array().cast("array<struct<item_id: bigint, distance: int>>")
    return F.concat(*found) if len(found) > 1 else found[0] if found else none


def find_leaks(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.06) -> DataFrame:
    """One row per document and benchmark item in it: ``doc_id``, ``item_id``, ``distance``.
    Repeated rows of either table each give rows of their own."""
    return (docs.select("doc_id", leaked_items("text", benchmark, edit_rate).alias("leaks"))
            .select("doc_id", F.inline("leaks")))


def drop_leaking(docs: DataFrame, benchmark: DataFrame, edit_rate: float = 0.06) -> DataFrame:
    """The documents without any benchmark item, with all their columns."""
    found = docs.select(F.struct("*").alias("doc"),
                        leaked_items("text", benchmark, edit_rate).alias("leaks"))
    return found.where(F.size("leaks") == 0).select("doc.*")
