"""Unigram tokenisation with the pieces of a SentencePiece model file.

A text is cut into the pieces whose log scores add up highest. Pieces are found with a
double-array trie over UTF-8 bytes, and all positions of many words walk the trie together in
numpy. A space becomes the marker ``U+2581`` and starts a piece, and a line feed is never
part of one, so every run of spaces with the word after it is tokenised on its own, and recurring
ones are remembered. A character that
no piece covers is written as byte pieces, so decoding gives every text back unchanged.
"""

from __future__ import annotations

import heapq
import os
import re
from bisect import bisect
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gradewise.llm.texts import blocks_of

MARKER = "▁".encode()
_LITERAL = b"\xf8" + MARKER[1:]  # a marker written in the text itself; no UTF-8 text holds F8
_PART = re.compile(rb" +[^ \n]*|[^ \n]+|\n")
_END = 256
_SEARCHED = 512  # cells of the double array looked at together for a free place
_CACHED_PARTS = 150_000
_CUT_BYTES = 1 << 17  # parts tokenised together; bounds the tables of the Viterbi pass
_UNKNOWN_PENALTY = 10.0


@dataclass
class Trie:
    """Double array: from state ``s``, byte ``b`` leads to ``base[s] + b`` if its ``check`` is
    ``s``. ``piece`` holds the piece that ends in a state, or -1."""
    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray


def build_trie(keys: dict[bytes, int]) -> Trie:
    children: list[dict[int, int]] = [{}]
    ends = {}
    for key, value in keys.items():
        node = 0
        for byte in key:
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
            node = children[node][byte]
        ends[node] = value
    size = 4 * len(children) + 4 * _SEARCHED
    base, check, piece = (np.full(size, fill, np.int32) for fill in (0, -1, -1))
    taken = np.zeros(size, bool)
    taken[0] = True
    state_of, free = {0: 0}, 1
    # Wide nodes first, while there is room for them; single children then fill the gaps.
    queue = [(0, 0)]
    while queue:
        _, node = heapq.heappop(queue)
        state = state_of[node]
        piece[state] = ends.get(node, -1)
        if not children[node]:
            continue
        codes = np.fromiter(children[node], np.int64)
        codes -= codes.min()
        at = free
        while True:
            gaps = at + np.flatnonzero(~taken[at:at + _SEARCHED])
            fits = gaps[~taken[gaps[:, None] + codes].any(1)] if len(codes) > 1 else gaps
            fits = fits[fits >= min(children[node])]
            if len(fits):
                break
            at += _SEARCHED
        base[state] = fits[0] - min(children[node])
        for byte, child in children[node].items():
            cell = base[state] + byte
            taken[cell], check[cell], state_of[child] = True, state, int(cell)
            heapq.heappush(queue, (-len(children[child]), child))
        if taken[free:free + _SEARCHED].mean() > 0.95:
            free += _SEARCHED // 2
    used = int(np.flatnonzero(taken)[-1]) + 1 + _END + 1
    return Trie(base[:used], check[:used], piece[:used])


class PieceModel:
    """Pieces with log scores, able to encode and decode."""

    def __init__(self, pieces: list[bytes], scores: np.ndarray, plain: list[int],
                 byte_ids: list[int]):
        """``plain`` are the ids a text may be cut into, ``byte_ids`` those of the 256 bytes."""
        self.trie = build_trie({pieces[i]: i for i in plain})
        self.scores = np.asarray(scores, np.float64)
        self.unknown = float(self.scores[plain].min()) - _UNKNOWN_PENALTY
        self.byte_ids = np.array(byte_ids, np.int32)
        self.written = [p.replace(MARKER, b" ") for p in pieces]
        for value, i in enumerate(byte_ids):
            self.written[i] = bytes([value])
        self._cache: dict[bytes, bytes] = {}

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_cache": {}}

    @classmethod
    def load(cls, path: str, ranked: bool = True) -> PieceModel:
        """Read a model file. With ``ranked`` its scores are merge ranks, as in BPE models; by
        Zipf's law a piece of rank r then has a probability in proportion to 1 / (r + 1)."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        pieces = [model.id_to_piece(i) for i in ids]
        plain = [i for i in ids if not (model.is_control(i) or model.is_unknown(i)
                                        or model.is_unused(i) or model.is_byte(i))]
        scores = np.array([model.get_score(i) for i in ids])
        if ranked:
            order = np.argsort(-scores[plain], kind="stable")
            rank = np.empty(len(plain))
            rank[order] = np.arange(1, len(plain) + 1)
            scores[plain] = -np.log(rank) - np.log(np.sum(1 / rank))
        plain = [i for i in plain if "\n" not in pieces[i]]
        return cls([p.encode() for p in pieces], scores, plain,
                   [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)])

    def _matches(self, data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every piece at every position of ``at``: its position, length and id."""
        where, length, ids = [], [], []
        state, start, depth = np.zeros(len(at), np.int64), at, 0
        while len(start):
            following = self.trie.base[state] + data[start + depth]
            valid = self.trie.check[following] == state
            state, start, depth = following[valid], start[valid], depth + 1
            piece = self.trie.piece[state]
            ended = piece >= 0
            where.append(start[ended])
            length.append(np.full(len(where[-1]), depth))
            ids.append(piece[ended])
        return np.concatenate(where), np.concatenate(length), np.concatenate(ids)

    def _cut(self, parts: list[bytes]) -> list[bytes]:
        """Token ids (int32 bytes) of each part, by a Viterbi pass over all parts at once.

        The pass runs from the ends of the parts to their starts; parts advance together, one
        character a step. Of equal sums the longer first piece wins.
        """
        if not parts:
            return []
        joined = b"\0".join(parts) + b"\0"
        data = np.frombuffer(joined, np.uint8).astype(np.int64)
        sizes = np.array([len(p) for p in parts])
        stops = np.cumsum(sizes + 1) - 1
        data[stops] = _END
        data = np.append(data, _END)
        begins = np.flatnonzero((data[:-1] & 0xC0 != 0x80) | (data[:-1] == _END))
        chars = begins[data[begins] != _END]
        width = np.diff(np.append(begins, len(data)))[data[begins] != _END]
        where, length, ids = self._matches(data, chars)
        char_width = np.zeros(len(data), np.int64)
        char_width[chars] = width
        covered = np.zeros(len(data), bool)
        covered[where[length == char_width[where]]] = True
        lone = chars[~covered[chars]]
        where = np.concatenate([where, lone])
        length = np.concatenate([length, char_width[lone]])
        score = np.concatenate([self.scores[ids], np.full(len(lone), self.unknown)])
        ids = np.concatenate([ids, np.full(len(lone), -1)])

        order = np.cumsum(char_width > 0)                     # characters before each byte
        last = stops[np.searchsorted(stops, where)]
        left = order[last] - order[where]                     # characters after this one
        sort = np.argsort((left * len(data) + where) * 1024 - np.minimum(length, 1023))
        where, length, score, ids, left = (x[sort] for x in (where, length, score, ids, left))
        best = np.zeros(len(data))
        choice = np.full(len(data), -1, np.int64)
        levels = np.flatnonzero(np.diff(left, prepend=-1))
        for a, b in zip(levels, np.append(levels[1:], len(left))):
            total = score[a:b] + best[where[a:b] + length[a:b]]
            heads = np.flatnonzero(np.diff(where[a:b], prepend=-1))
            top = np.maximum.reduceat(total, heads)
            group = np.repeat(np.arange(len(heads)), np.diff(np.append(heads, b - a)))
            equal = np.flatnonzero(total == top[group])
            winner = equal[np.flatnonzero(np.diff(group[equal], prepend=-1))]
            best[where[a + heads]] = top
            choice[where[a + heads]] = a + winner

        at, owner = np.concatenate([[0], stops[:-1] + 1]), np.arange(len(parts))
        at, owner = at[sizes > 0], owner[sizes > 0]
        steps = []
        while len(at):
            taken = choice[at]
            steps.append((owner, at, taken))
            at = at + length[taken]
            more = data[at] != _END
            at, owner = at[more], owner[more]
        if not steps:
            return [b""] * len(parts)
        owner, at, taken = (np.concatenate(x) for x in zip(*steps))
        sort = np.argsort(owner, kind="stable")
        owner, at, taken = owner[sort], at[sort], taken[sort]
        count = np.where(ids[taken] < 0, length[taken], 1)    # an unknown character: its bytes
        token, owner = np.repeat(ids[taken], count), np.repeat(owner, count)
        offset = np.arange(len(token)) - np.repeat(np.cumsum(count) - count, count)
        raw = data[np.repeat(at, count) + offset]
        raw[raw == _LITERAL[0]] = MARKER[0]
        token = np.where(token < 0, self.byte_ids[np.minimum(raw, 255)], token).astype(np.int32)
        bounds = np.searchsorted(owner, np.arange(len(parts) + 1))
        return [token[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of texts; a space is put in front of each, as the model expects."""
        parts = [_PART.findall(b" " + t.encode().replace(MARKER, _LITERAL)) if t else []
                 for t in texts]
        wanted = set().union(*parts)
        if len(self._cache) + len(wanted) > _CACHED_PARTS:
            self._cache = {p: self._cache[p] for p in wanted if p in self._cache}
        fresh = [p for p in wanted if p not in self._cache]
        # A NUL in the text would look like the end of a part; its byte piece is known.
        plain = sorted((p for p in fresh if b"\0" not in p), key=len)
        ends = list(accumulate(map(len, plain)))
        at = 0
        while at < len(plain):
            stop = max(bisect(ends, (ends[at - 1] if at else 0) + _CUT_BYTES), at + 1)
            own = plain[at:stop]
            self._cache.update(zip(own, self._cut([p.replace(b" ", MARKER) for p in own])))
            at = stop
        for part in (p for p in fresh if b"\0" in p):
            cut = self._cut([x.replace(b" ", MARKER) for x in part.split(b"\0")])
            self._cache[part] = self.byte_ids[:1].tobytes().join(cut)
        return [np.frombuffer(b"".join(map(self._cache.__getitem__, p)), np.int32) for p in parts]

    def decode(self, ids: np.ndarray | list[int]) -> str:
        """The text of token ids: markers become spaces, byte pieces bytes; the first space is
        the one that encoding put there."""
        raw = b"".join([self.written[i] for i in ids])
        return raw.removeprefix(b" ").decode("utf-8", "replace")


def default_model_path() -> str:
    """The model file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def load_model(spark: SparkSession, path: str | None = None, ranked: bool = True):
    """The model as a broadcast value. Its size is that of the vocabulary, not of the data."""
    return spark.sparkContext.broadcast(PieceModel.load(path or default_model_path(), ranked))


def encode_texts(docs: DataFrame, model) -> DataFrame:
    """``doc_id``, ``ids`` (token ids of the whole text) and ``round_trip`` per document.

    ``model`` comes from :func:`load_model`. ``round_trip`` says that decoding gave the text back.
    A null or empty text has no tokens. Repeated rows stay repeated.
    """

    def encode(texts: pa.Array) -> pa.Array:
        coder: PieceModel = model.value
        ids, same = [], []
        for block in blocks_of(texts, 1 << 20):
            plain = [b.decode() for b in block]
            coded = coder.encode(plain)
            ids += coded
            same += [coder.decode(i.tolist()) == t for i, t in zip(coded, plain)]
        bounds = np.cumsum([0] + [len(x) for x in ids])
        tokens = np.concatenate(ids) if ids else np.zeros(0, np.int32)
        return pa.StructArray.from_arrays(
            [pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(tokens)),
             pa.array(same, pa.bool_())], ["ids", "same"])

    coded = F.arrow_udf(encode, "struct<ids: array<int>, same: boolean>")("text")
    return docs.select("doc_id", coded.alias("coded")).select(
        "doc_id", "coded.ids", F.col("coded.same").alias("round_trip"))


def decode_tokens(tokens: DataFrame, model) -> DataFrame:
    """``doc_id`` and the ``text`` of each row of token ``ids``; null ids give a null text."""

    def decode(ids: pa.Array) -> pa.Array:
        return pa.array([None if x is None else model.value.decode(x) for x in ids.to_pylist()],
                        pa.string())

    return tokens.select("doc_id", F.arrow_udf(decode, "string")("ids").alias("text"))
