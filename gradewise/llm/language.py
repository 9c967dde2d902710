"""Language identification from averaged embeddings of hashed subwords.

A text is the average of the embeddings of its subwords (two to four bytes of one word, word
edges included, hashed into a fixed number of slots), followed by a linear softmax. The model is
trained by stochastic gradient descent in numpy on a bounded sample of labelled documents. A
temperature fitted on documents kept out of training makes the softmax a probability, so that a
text can be rejected when its best language is more likely wrong than right.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
_SLOT_BITS = 16
_PIECE_BYTES = 1 << 20
_FOLD = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))


def has_letter(text: str) -> bool:
    return any(map(str.isalpha, text))


def subwords(text: str) -> np.ndarray:
    """Slots of the subwords of one piece of text."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(_FOLD) + b" ",
                         np.uint8)
    solid, slots = data != 32, []
    for n in (2, 3, 4):
        code = np.zeros(max(len(data) - n + 1, 0), np.uint32)
        whole = np.ones(len(code), bool)
        for j in range(n):
            code = code << np.uint32(8) | data[j:j + len(code)]
            if 0 < j < n - 1:
                whole &= solid[j:j + len(code)]
        if n == 2:
            whole = solid[:-1] | solid[1:]
        code = code[whole] * np.uint32(0x9E3779B1) + np.uint32(n * 0x3C6EF372)
        slots.append(code >> np.uint32(32 - _SLOT_BITS))
    return np.concatenate(slots)


@dataclass
class LanguageModel:
    """Languages and, for each subword slot, its share of every language's score.

    The layers are linear, so embedding times output weights is one table.
    """
    languages: list[str]
    shares: np.ndarray
    bias: np.ndarray
    sharpness: float = 1.0

    def raw(self, text: str) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for at in range(0, len(text), _PIECE_BYTES):
            slots = subwords(text[at:at + _PIECE_BYTES])
            total += self.shares[slots].sum(0, dtype=np.float64)
            n += len(slots)
        return total / max(n, 1) + self.bias

    def probabilities(self, text: str) -> np.ndarray:
        z = self.raw(text) * self.sharpness
        p = np.exp(z - z.max())
        return p / p.sum()


def _sample(docs: DataFrame, per_language: int, max_documents: int, words: int) -> list[tuple]:
    """Labelled passages for training: for each language the documents that come first in hash
    order, ``per_language`` or an equal share of ``max_documents``, and one at least. Each gives one
    long and one short passage from anywhere in its text."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    languages = labelled.select("lang").distinct().count()
    share = max(min(per_language, max_documents // max(languages, 1)), 1)
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = (labelled.select("doc_id", "lang").withColumn("_rank", F.row_number().over(order))
              .where(F.col("_rank") <= share).select("doc_id"))

    def passages(ids: pa.Array, texts: pa.Array) -> pa.Array:
        out = []
        for key, text in zip(ids.to_pylist(), texts):
            found = (text.as_py() or "").split()
            pick = np.random.default_rng(key % 2**32)
            own = []
            for size in (words, 8):
                at = int(pick.integers(0, max(len(found) - size, 0) + 1))
                own.append(" ".join(w[:40] for w in found[at:at + size]))
            out.append(own)
        return pa.array(out, pa.list_(pa.string()))

    # At most max_documents ids, or one for each language if there are more languages.
    rows = (labelled.join(F.broadcast(chosen), "doc_id", "left_semi")
            .select("doc_id", "lang", F.arrow_udf(passages, "array<string>")(
                F.col("doc_id").cast("bigint"), "text").alias("passages")).collect())
    return sorted((r.doc_id, r.lang, p) for r in rows for p in r.passages if has_letter(p))


def train(docs: DataFrame, per_language: int = 800, max_documents: int = 80_000,
          passage_words: int = 150, dimensions: int = 16, epochs: int = 6,
          rate: float = 0.5) -> LanguageModel:
    """Fit a model on the rows of ``docs`` with a language.

    Every language is learned. The sample is bounded by ``per_language`` documents of a language,
    ``max_documents`` shared among all of them, and ``passage_words`` words each. Without labelled text the model knows no
    language. The same rows give the same model, in whatever order they come.
    """
    rows = _sample(docs, per_language, max_documents, passage_words)
    languages = sorted({lang for _, lang, _ in rows})
    if not languages:
        return LanguageModel([], np.zeros((1 << _SLOT_BITS, 0), np.float32), np.zeros(0))
    spread = np.random.default_rng(1)
    embed = spread.normal(0, 0.1, (1 << _SLOT_BITS, dimensions)).astype(np.float32)
    output = np.zeros((dimensions, len(languages)), np.float32)
    bias = np.zeros(len(languages), np.float32)
    seen = [(*np.unique(subwords(text), return_counts=True), languages.index(lang))
            for _, lang, text in rows]
    taught = {lang for key, lang, _ in rows if key % 5 != 4}
    held = np.array([key % 5 == 4 and lang in taught for key, lang, _ in rows])
    fitted = np.flatnonzero(~held)
    steps = epochs * len(fitted)
    for step in range(steps):
        if step % len(fitted) == 0:
            spread.shuffle(fitted)
        slots, times, lang = seen[fitted[step % len(fitted)]]
        weight = (times / times.sum()).astype(np.float32)
        mean = weight @ embed[slots]
        z = mean @ output + bias
        p = np.exp(z - z.max())
        p /= p.sum()
        p[lang] -= 1
        p *= rate * (1 - step / steps)
        back = output @ p
        output -= np.outer(mean, p)
        bias -= 0.1 * p
        embed[slots] -= np.minimum(weight * len(slots), 10)[:, None] * back
    model = LanguageModel(languages, embed @ output, bias.astype(np.float64))
    checked = [(model.raw(rows[i][2]), seen[i][2]) for i in np.flatnonzero(held)]
    if checked:
        z, truth = np.array([c[0] for c in checked]), np.array([c[1] for c in checked])

        def loss(sharpness: float) -> float:
            s = z * sharpness
            top = s.max(1)
            return float(np.mean(np.log(np.exp(s - top[:, None]).sum(1)) + top
                                 - s[np.arange(len(s)), truth]))

        model.sharpness = min((2.0**e for e in np.arange(-4, 3.25, 0.25)), key=loss)
    return model


def identify_language(docs: DataFrame, model: LanguageModel,
                      min_probability: float = 0.5) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` and ``rejected`` added; equal names are replaced.

    Only ``text`` is looked at, all of it. ``score`` is the calibrated probability of
    ``lang_pred``. A text that is null or has no letter is ``und`` with score 0. ``rejected``
    marks these and texts whose score is below ``min_probability``.
    """

    def predict(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for value in texts:
            text = value.as_py()
            if not text or not model.languages or not has_letter(text):
                langs.append(UNDETERMINED)
                scores.append(0.0)
            else:
                p = model.probabilities(text)
                langs.append(model.languages[int(p.argmax())])
                scores.append(float(p.max()))
        return pa.StructArray.from_arrays(
            [pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    found = F.arrow_udf(predict, "struct<lang: string, score: double>")("text")
    own = [c for c in docs.columns if c.lower() not in ("lang_pred", "score", "rejected")]
    return (docs.select(F.struct(*[F.col(f"`{c}`") for c in own]).alias("doc"),
                        found.alias("found"))
            .select(*[F.col(f"doc.`{c}`") for c in own], F.col("found.lang").alias("lang_pred"),
                    F.col("found.score").alias("score"),
                    ((F.col("found.lang") == UNDETERMINED)
                     | (F.col("found.score") < min_probability)).alias("rejected")))
