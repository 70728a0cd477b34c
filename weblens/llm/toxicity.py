"""Toxic documents and the sentences that make them so.

Labels say only whether a whole document is toxic.  The model scores
sentences: a document is toxic if any of its sentences is, so its score
is one minus the chance that none is (noisy-or).  Training pushes the blame from
documents to those sentences that clean documents never have
(multiple-instance learning).  A sentence is scored by its words and by the
beginnings of its words, so that new inflections of a known word count.
"""

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.llm.common import drawn

#: A sentence runs to the next end mark or line end; exclamations of few letters are taken together.
SENTENCE = re.compile(r"[^\n]{1,40}[^.!?\n]*")
WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that are features.
BEGINNINGS = (4, 5)
#: Features must occur in so many training documents.
LEAST_DOCS = 4
#: A worker forgets its words when it has met this many.
WORDS_KEPT = 1_000_000


def features(word: str) -> list[int]:
    """The word itself and its beginnings, as hashes."""
    return [zlib.crc32(part.encode()) for part in (word + "$", *(word[:n] for n in BEGINNINGS if len(word) >= n))]


def _bags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document its label, the hashes of its features, and how many each sentence has."""
    for batch in batches:
        hashes, sizes = [], []
        for text in batch["text"]:
            found = [[h for word in set(WORD.findall(s.lower())) for h in features(word)] for s in SENTENCE.findall(text.as_py() or "")]
            hashes.append(np.array([h for s in found for h in s], dtype="<u4").tobytes())
            sizes.append(np.array([len(s) for s in found if s], dtype="<u4").tobytes())
        yield pa.record_batch({"toxic": batch["toxic"], "hashes": pa.array(hashes, pa.binary()), "sizes": pa.array(sizes, pa.binary())})


class Model:
    """Weights of features in a sentence."""

    def __init__(self, bias: float, weights: dict[int, float]):
        self.bias, self.weights = bias, weights
        self.words: dict[str, float] = {}

    def weight(self, word: str) -> float:
        known = self.words.get(word)
        if known is None:
            if len(self.words) >= WORDS_KEPT:
                self.words.clear()
            known = self.words[word] = sum(self.weights.get(h, 0.0) for h in features(word))
        return known

    def sentences(self, text: str) -> list[tuple[str, float]]:
        """Every sentence with the log odds that it is toxic."""
        return [(s, self.bias + sum(map(self.weight, set(WORD.findall(s.lower()))))) for s in SENTENCE.findall(text)]

    def score(self, text: str | None) -> float:
        """One minus the chance that no sentence is toxic; 0 for a text without any."""
        return chance([z for _, z in self.sentences(text or "")])


def chance(odds: list[float]) -> float:
    """Noisy-or of sentences given by their log odds."""
    return float(-np.expm1(-np.logaddexp(0, odds).sum()))


def fit(labels: np.ndarray, weights: np.ndarray, hashes: list[np.ndarray], sizes: list[np.ndarray], rounds: int = 120) -> Model:
    """Fit sentence weights to document labels by adaptive gradient steps on the noisy-or likelihood.

    A document's surprise S is the sum of log(1 + odds) over its sentences, and
    its score is 1 - exp(-S).
    """
    docs = np.repeat(np.arange(len(labels)), [len(s) for s in sizes])
    lengths = np.concatenate([*sizes, np.empty(0, "<u4")]).astype(np.int64)
    sentence = np.repeat(np.arange(len(lengths)), lengths)
    values, column = np.unique(np.concatenate([*hashes, np.empty(0, "<u4")]), return_inverse=True)
    pairs = np.unique(docs[sentence] * np.int64(len(values) + 1) + column) % (len(values) + 1)
    usual = np.bincount(pairs, minlength=len(values)) >= LEAST_DOCS
    sentence, column = sentence[usual[column]], (np.cumsum(usual) - 1)[column[usual[column]]]
    values = values[usual]

    bias, w = -6.0, np.zeros(len(values))
    seen, seen_bias = np.full(len(values), 1e-3), 1e-3
    for _ in range(rounds):
        z = np.clip(bias + np.bincount(sentence, w[column], len(lengths)), -30, 30)
        surprise = np.bincount(docs, np.logaddexp(0, z), len(labels)) + 1e-9
        blame = weights * np.where(labels == 1, -1 / np.expm1(np.minimum(surprise, 50)), 1.0)
        slope = blame[docs] / (1 + np.exp(-z)) if len(docs) else np.empty(0)
        gradient = np.bincount(column, slope[sentence], len(values)) + 1e-2 * w
        seen += gradient**2
        seen_bias += slope.sum() ** 2
        w -= 0.5 * gradient / np.sqrt(seen)
        w = np.sign(w) * np.maximum(0, np.abs(w) - 0.5 * 0.1 / np.sqrt(seen))
        bias -= 0.5 * slope.sum() / np.sqrt(seen_bias)
    telling = np.flatnonzero(w)
    return Model(float(bias), dict(zip(values[telling].tolist(), w[telling].tolist(), strict=True)))


def train(docs: DataFrame, labels: DataFrame, usable: Column, per_label: int = 3000, longest: int = 20_000) -> Model:
    """Learn from labelled documents for whose ``doc_id`` the column ``usable`` is true.

    The model is fitted on a sample: of each label at most ``per_label``
    documents of at most ``longest`` characters, chosen by a hash of the
    doc_id and weighed so that each label counts by its share.  Null labels and
    doc_ids are left out; contradicting labels count as toxic.  Without any
    toxic document every sentence scores close to 0.
    """
    known = labels.where(usable & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    texts = docs.select("doc_id", "text").where(F.length("text") <= longest).join(F.broadcast(drawn(known, "toxic", per_label)), "doc_id")  # at most 2 * per_label rows
    rows = texts.select("toxic", "text").mapInArrow(_bags, "toxic int, hashes binary, sizes binary").toPandas()
    of = {row.toxic: row["count"] for row in known.groupBy("toxic").count().collect()}
    label = rows["toxic"].to_numpy(dtype=int)
    share = np.array([of.get(k, 0) / max(1, (label == k).sum()) for k in (0, 1)])
    weights = share[label] / share.max() if len(label) else np.empty(0)
    unpack = lambda column: [np.frombuffer(x, "<u4") for x in rows[column]]
    return fit(label, weights, unpack("hashes"), unpack("sizes"))


def score(docs: DataFrame, model: Model, offending: float = 0.5) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``score`` from 0 to 1 and the ``sentences`` that score ``offending`` or more.

    Empty and null texts have no sentence and score 0.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model.bias, model.weights))
    least = np.log(offending / (1 - offending))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*sent.value)
        for batch in batches:
            scores, found = [], []
            for text in batch["text"]:
                sentences = own.sentences(text.as_py() or "")
                scores.append(chance([z for _, z in sentences]))
                found.append([s.strip() for s, z in sentences if z >= least])
            yield pa.record_batch({"doc_id": batch["doc_id"], "score": pa.array(scores, pa.float64()), "sentences": pa.array(found, pa.list_(pa.string()))})

    rows = docs.select(F.col("doc_id").cast("long"), "text")
    return rows.mapInArrow(scan, "doc_id long, score double, sentences array<string>")


def drop_toxic(docs: DataFrame, model: Model, least: float) -> DataFrame:
    """The rows of ``docs`` that score below ``least``, with all their columns; null texts stay."""
    sent = docs.sparkSession.sparkContext.broadcast((model.bias, model.weights))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*sent.value)
        for batch in batches:
            yield batch.filter(pa.array([own.score(text.as_py()) < least for text in batch["text"]], pa.bool_()))

    return docs.mapInArrow(keep, docs.schema)
