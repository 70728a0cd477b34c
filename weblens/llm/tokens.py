"""Token ids of whole texts, by a tokenizer file of the ``tokenizers`` library.

Most words of a corpus come again and again.  For a tokenizer that ignores
case and white space, each worker therefore keeps the ids of the words it has
met and sends only new ones to the tokenizer, which takes a third of the time.
Other tokenizers, and texts in which a word's ids may depend on its
neighbours, are encoded whole.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
from pyspark.sql import SparkSession

#: Texts are encoded in groups of about this many characters, which bounds what is held at once.
CHARS_AT_ONCE = 1 << 20
#: A worker forgets its words when it has met this many.
WORDS_KEPT = 1_000_000
#: Between a letter and one of these marks a new token always begins.
MARKS = '!"#$%&()*+,-./:;=>?@[]^_`{|}~'
_MARK = re.compile(rb"[%s](?<=[a-z].)" % re.escape(MARKS).encode())
#: First bytes of accents that join with the letter before them, the start of special tokens, and the separator.
_ENTWINED = (b"\xcc", b"\xcd", b"<|", b"\0")


def tokenizer_file(spark: SparkSession, path: str):
    """The text of a tokenizer file as a broadcast, for executors that cannot see the path."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def largest_id(json: str) -> int:
    """The largest id that a tokenizer gives, those of added tokens included."""
    from tokenizers import Tokenizer

    return max(Tokenizer.from_str(json).get_vocab(with_added_tokens=True).values(), default=0)


class WordCache:
    """Encodes texts word by word, asking the tokenizer only for words not met before."""

    def __init__(self, tokenizer):
        from tokenizers import Tokenizer, pre_tokenizers

        self.tokenizer = tokenizer
        self.plain = Tokenizer(tokenizer.model)  # words of a-z need neither normalising nor splitting
        self.plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
        self.ids: dict[bytes, bytes] = {}
        ids = lambda text, by=tokenizer: by.encode(text, add_special_tokens=False).ids
        apart = [i for mark in MARKS for word in ("the", f"{mark}end") for i in ids(word)]
        joined = "\n".join(f" The{mark}end" for mark in MARKS)
        self.usable = ids(joined) == apart and len(ids("\0")) == 1 and ids("the ! end", self.plain) == ids("the ! end")

    def learn(self, words: list[bytes], tokenizer, separator: str, at_once: int = 100) -> None:
        """Encode many words at once, with a separator between them that none of them holds."""
        mark = tokenizer.encode(separator, add_special_tokens=False).ids[0]
        for k in range(0, len(words), at_once):
            part = words[k : k + at_once]
            found = tokenizer.encode_batch_fast([f" {separator} ".encode().join(part).decode()], add_special_tokens=False)[0].ids
            found = np.array(found, dtype="<u4")
            ends = [*np.flatnonzero(found == mark).tolist(), len(found)]
            raw, start = found.tobytes(), 0
            for word, end in zip(part, ends, strict=True):
                self.ids[word] = raw[4 * start : 4 * end]
                start = end + 1

    def encode(self, texts: list[str]) -> list[bytes]:
        raw = [text.encode() for text in texts]
        words = [None if any(x in text for x in _ENTWINED) else _MARK.sub(rb" \g<0>", text.lower()).split() for text in raw]
        if len(self.ids) > WORDS_KEPT:
            self.ids.clear()
        new = [word for word in set().union(*filter(None, words)) if word not in self.ids]
        self.learn([word for word in new if word.isalpha()], self.plain, "!")  # bytes: a-z only
        self.learn([word for word in new if not word.isalpha()], self.tokenizer, "\0")
        return [whole(self.tokenizer, text) if found is None else b"".join(map(self.ids.__getitem__, found)) for text, found in zip(texts, words, strict=True)]


def whole(tokenizer, text: str) -> bytes:
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


@lru_cache(maxsize=2)
def word_cache(json: str) -> WordCache:
    """One cache for each worker process and tokenizer."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already keep every core busy
    from tokenizers import Tokenizer

    return WordCache(Tokenizer.from_str(json))


def encode(texts: Iterable[str | None], json: str, end_id: int) -> Iterator[np.ndarray]:
    """Ids of each whole text as 32-bit integers, ``end_id`` appended; a null text counts as empty."""
    cache, end = word_cache(json), np.array([end_id], dtype="<u4").tobytes()

    def encoded(group: list[str]) -> Iterator[np.ndarray]:
        for ids in cache.encode(group) if cache.usable else (whole(cache.tokenizer, text) for text in group):
            yield np.frombuffer(ids + end, dtype="<u4")

    group, chars = [], 0
    for text in texts:
        group.append(text or "")
        chars += len(group[-1])
        if chars >= CHARS_AT_ONCE:
            yield from encoded(group)
            group, chars = [], 0
    yield from encoded(group)
