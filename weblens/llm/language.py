"""Language identification, by words first and by ever shorter letter sequences for unknown words.

A word that the model knows is scored by the logarithm of its frequency in
each language.  An unknown word is scored by its longest letter sequences of
which the model knows any.  The language with the highest sum over the whole
text wins, so a text in several languages gets the one it has most of.
"""

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weblens.llm.common import drawn

WORD = re.compile(r"[^\W\d_]+")
#: Lengths of the letter sequences, longest first; a word's ends count as letters.
GRAMS = (5, 4, 3, 2, 1)
#: A worker forgets its words when it has met this many.
WORDS_KEPT = 500_000
UNKNOWN = "und"


def words_of(text: str | None) -> list[str]:
    """The words of a text in lower case; signs such as ½, ² and ① are no letters."""
    found = WORD.findall((text or "").lower())
    if not "".join(found).isalpha():
        found = "".join(c if c.isalpha() else " " for c in " ".join(found)).split()
    return found


def grams(word: str, n: int) -> list[str]:
    """Sequences of ``n`` letters, marked by their length so that they differ from words."""
    marked = f"<{word}>" if n > 1 else word
    return [f"{n} {marked[i : i + n]}" for i in range(len(marked) - n + 1)]


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per batch and language, how often each word and letter sequence occurs."""
    for batch in batches:
        words: Counter[tuple[str, str]] = Counter()
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist(), strict=True):
            words.update((lang, word) for word in words_of(text))
        counts: Counter[tuple[str, str]] = Counter()
        for (lang, word), n in words.items():
            for part in (f"0 {word}", *(g for size in GRAMS for g in grams(word, size))):
                counts[lang, part] += n
        langs, parts = zip(*counts, strict=True) if counts else ((), ())
        yield pa.record_batch({"lang": pa.array(langs, pa.string()), "part": pa.array(parts, pa.string()), "n": pa.array(list(counts.values()), pa.int64())})


class Model:
    """Log frequencies of words and letter sequences in each language."""

    def __init__(self, langs: list[str], parts: dict[str, int], scores: np.ndarray):
        self.langs, self.parts, self.scores = langs, parts, scores
        self.rows: dict[str, int] = {}
        self.table = np.zeros((1024, len(langs)))

    def word(self, word: str) -> np.ndarray:
        known = self.parts.get(f"0 {word}")
        if known is not None:
            return self.scores[known]
        for n in GRAMS:
            found = [x for g in grams(word, n) if (x := self.parts.get(g)) is not None]
            if found:
                return self.scores[found].sum(axis=0) / len(found)
        return np.zeros(len(self.langs))

    def row(self, word: str) -> int:
        """Where the table holds the word's scores."""
        k = self.rows.get(word)
        if k is None:
            k = self.rows[word] = len(self.rows)
            if k == len(self.table):
                self.table = np.concatenate([self.table, np.zeros_like(self.table)])
            self.table[k] = self.word(word)
        return k

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language of a text and its probability; ``und`` and 0 if it has no letter."""
        words = words_of(text)
        if not words or not self.langs:
            return UNKNOWN, 0.0
        if len(self.rows) > WORDS_KEPT:
            self.rows.clear()
        found = [self.row(word) if k is None else k for word, k in zip(words, map(self.rows.get, words), strict=True)]
        rows, times = np.unique(found, return_counts=True)
        total = times @ self.table[rows]
        odds = np.exp(total - total.max())
        return self.langs[int(total.argmax())], float(odds.max() / odds.sum())


def train(docs: DataFrame, usable: Column, per_language: int = 1000, longest: int = 20_000) -> Model:
    """Learn from the rows of ``docs`` (``doc_id``, ``text``, ``lang``) for which ``usable`` is true.

    The model is fitted on a sample: of each language at most ``per_language``
    documents of at most ``longest`` characters, chosen by a hash of the doc_id.
    Only their ids are gathered first, so the other texts never move.  Rows with a null text,
    language or doc_id are left out, and equal rows count once.
    """
    texts = docs.where(usable & F.col("lang").isNotNull() & (F.length("text") <= longest)).select("doc_id", "lang", "text")
    chosen = drawn(texts.select("doc_id", "lang").distinct(), "lang", per_language)
    sample = texts.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").distinct()  # at most ``per_language`` ids a language
    counts = sample.select("lang", "text").mapInArrow(_parts, "lang string, part string, n long").groupBy("lang", "part").agg(F.sum("n").alias("n"))
    found = counts.toPandas()  # no more than the words and letter sequences of the sample

    langs = sorted(found["lang"].unique())
    names, at = np.unique(found["part"].to_numpy(dtype=str), return_inverse=True)
    table = np.zeros((len(names), len(langs)))
    table[at, np.searchsorted(langs, found["lang"])] = found["n"]
    kinds = np.array([name[:1] for name in names])
    for kind in np.unique(kinds):  # frequencies are among words, or among sequences of one length
        of = kinds == kind
        smooth = table[of] + 0.5
        table[of] = np.log(smooth / smooth.sum(axis=0))
    return Model(langs, {name: k for k, name in enumerate(names.tolist())}, table)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``lang_pred`` and ``score``, the probability of that language.

    A null text or one without any letter gives ``und`` and 0.  Ties go to the
    language that comes first in code-point order.
    """
    sent = docs.sparkSession.sparkContext.broadcast((model.langs, model.parts, model.scores))  # bounded by the sample it was learned from

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Model(*sent.value)
        for batch in batches:
            found = [own.predict(text.as_py()) for text in batch["text"]]
            yield pa.record_batch({"doc_id": batch["doc_id"], "lang_pred": pa.array([x for x, _ in found], pa.string()), "score": pa.array([x for _, x in found], pa.float64())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, lang_pred string, score double")
