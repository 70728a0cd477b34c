"""Byte-pair encoding with a lexicon of frequent words, and decoding.

Few different words make up most of a corpus.  They are counted over all
documents, encoded once, and compiled into a minimal acyclic transducer: an
automaton in which words share their beginnings and, where what follows is the same, their
ends.  Its edges carry numbers that add up to the place of the word's ids in a
list.  The transducer is one file in the shared folder, which executors map into
memory.  All different words of a batch walk through it at the same time.

Words that the lexicon lacks are encoded exactly, by the tokenizer's own merges,
also many at the same time.  So the lexicon decides how fast a text is encoded, never how.
"""

import heapq
import json
import re
import string
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weblens.llm.common import file_system, stored
from weblens.llm.tokens import tokenizer_file
from weblens.sources.files import fresh_path

#: Words in the lexicon, at most, and bytes in a word of it.
WORDS, LONGEST = 50_000, 48
#: So many pieces are merged at the same time; longer ones than ``SHORT`` are merged each on their own.
PIECES_AT_ONCE, SHORT = 4096, 64
#: A worker forgets the unseen words it has encoded when there are this many.
WORDS_KEPT = 300_000
#: Texts are encoded in groups of about this many characters.
CHARS_AT_ONCE = 1 << 20
#: Rows of ids that are decoded before their texts are passed on.
ROWS_AT_ONCE = 500
#: First bytes of accents that join with the letter before them; case is then left to the tokenizer.
_ACCENTS = (b"\xcc", b"\xcd")


class Merges:
    """Encodes words by the merges of a BPE tokenizer that drops white space and marks the ends of words."""

    def __init__(self, text: str):
        from tokenizers import Tokenizer

        spec, self.tokenizer = json.loads(text), Tokenizer.from_str(text)
        model, added = spec["model"], spec["added_tokens"]
        plain = all(not any(token[k] for k in ("single_word", "lstrip", "rstrip", "normalized")) for token in added)
        usual = model["type"] == "BPE" and not any(model.get(k) for k in ("dropout", "unk_token", "byte_fallback", "ignore_merges", "continuing_subword_prefix"))
        if not (plain and usual and self.pieces(" The\n end ") == self.pieces("the") + self.pieces("end")):
            raise ValueError("the tokenizer must be a plain BPE that drops white space and ignores case")
        self.vocab, self.end = model["vocab"], model.get("end_of_word_suffix") or ""
        pairs = (pair if isinstance(pair, list) else pair.split(" ") for pair in model["merges"])
        self.ranks = {(self.vocab[a], self.vocab[b]): (rank, self.vocab[a + b]) for rank, (a, b) in enumerate(pairs)}
        self.added = {token["content"]: token["id"] for token in added}
        self.special = re.compile("|".join(map(re.escape, sorted(self.added, key=len, reverse=True)))) if added else None
        self.tokens = {number: token for token, number in (self.vocab | self.added).items()}
        self.mark = self.pieces("\0")
        if self.pieces("the \0 end") != ["the", *self.mark, "end"]:
            raise ValueError("the tokenizer must keep a zero byte between spaces as a piece of its own")
        self.marks = {mark.encode(): mark for mark in string.punctuation if self.pieces(f"the{mark}") == ["the", mark]}
        self.kept: dict[bytes, bytes] = {}
        # The same as arrays: ids of single letters within and at the end of a piece, and pairs in ascending order.
        self.within, self.last = (np.array([self.vocab.get(chr(c) + end, -1) for c in range(512)]) for end in ("", self.end))
        pairs = np.array([[a * len(self.tokens) + b, *found] for (a, b), found in self.ranks.items()], np.int64).reshape(-1, 3)
        self.pairs, self.pair_ranks, _ = pairs[pairs[:, 0].argsort()].T
        self.none = len(model["merges"])
        self.joined = np.zeros(self.none + 1, np.int64)
        self.joined[pairs[:, 1]] = pairs[:, 2]

    def pieces(self, text: str) -> list[str]:
        """The parts of a text that are merged each on their own."""
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(text))]

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The ids of each word as little-endian 32-bit integers."""
        if len(self.kept) > WORDS_KEPT:
            self.kept.clear()
        new = [word for word in words if word not in self.kept]
        of = self.pieces_of(new)
        different = sorted(set(chain(*of)), key=len)
        ids: dict[str, bytes] = {}
        for k in range(0, len(different), PIECES_AT_ONCE):
            some = different[k : k + PIECES_AT_ONCE]
            ids |= zip(some, self.merged_together(some), strict=True)
        for word, pieces in zip(new, of, strict=True):
            self.kept[word] = b"".join([ids[piece] for piece in pieces])
        return [self.kept[word] for word in words]

    def pieces_of(self, words: list[bytes]) -> list[list[str]]:
        """The pieces of each word; only words of more than letters a-z and a mark at the end need the tokenizer."""
        found: list[list[str]] = []
        asked, places = [], []
        for word in words:
            mark = self.marks.get(word[-1:])
            letters = word[:-1] if mark else word
            if letters.isalpha() and letters.islower():  # bytes: a-z only
                found.append([letters.decode(), mark] if mark else [letters.decode()])
            elif b"\0" in word:
                found.append(self.pieces(word.decode()))
            else:
                asked.append(word)
                places.append(len(found))
                found.append([])
        place = iter(places)
        at = next(place, None)
        for piece in self.pieces(b" \0 ".join(asked).decode()):
            if piece == self.mark[0]:
                at = next(place)
            else:
                found[at].append(piece)
        return found

    def _ranks_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of ids; ``none`` if it is never joined."""
        wanted = left * len(self.tokens) + right
        found = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where((self.pairs[found] == wanted) & (left >= 0) & (right >= 0), self.pair_ranks[found], self.none)

    def merged_together(self, pieces: list[str]) -> list[bytes]:
        """What ``merged`` gives for each piece: every step joins one pair in each piece that still has any."""
        short = [piece for piece in pieces if len(piece) <= SHORT and max(piece) < "\u0200"]
        found = {piece: np.array(self.merged(piece), "<u4").tobytes() for piece in set(pieces).difference(short)}
        width, n = max(map(len, short), default=0), len(short)
        if n and len(self.pairs):
            letters = np.array(short, f"U{width}").view(np.uint32).reshape(n, width)
            sizes, place = np.array([*map(len, short)]), np.arange(width)
            ids = np.where(place < sizes[:, None] - 1, self.within[letters], np.where(place < sizes[:, None], self.last[letters], -1))
            ids = np.pad(ids, ((0, 0), (0, 1)), constant_values=-1)
            ranks = np.pad(self._ranks_of(ids[:, :-1], ids[:, 1:]), ((0, 0), (0, 1)), constant_values=self.none)
            on = np.arange(n)
            while True:
                at = ranks[on].argmin(axis=1)
                best = ranks[on, at]
                go = best < self.none
                on, at, best = on[go], at[go], best[go]
                if not len(on):
                    break
                moved = place >= at[:, None] + 1
                for table in (ids, ranks):
                    old = table[on]
                    table[on, :-1] = np.where(moved, old[:, 1:], old[:, :-1])
                ids[on, at], ids[on, -1], ranks[on, -1] = self.joined[best], -1, self.none
                ranks[on, at] = self._ranks_of(ids[on, at], ids[on, at + 1])
                inner = at > 0
                on_, at_ = on[inner], at[inner]
                ranks[on_, at_ - 1] = self._ranks_of(ids[on_, at_ - 1], ids[on_, at_])
            raw, ends = ids[ids >= 0].astype("<u4").tobytes(), 4 * np.cumsum((ids >= 0).sum(axis=1))
            found |= {piece: raw[a:b] for piece, a, b in zip(short, [0, *ends.tolist()], ends.tolist(), strict=False)}
        return [found[piece] for piece in pieces]

    def merged(self, piece: str) -> list[int]:
        """Join the neighbours of lowest rank, leftmost first, until no pair can be joined."""
        symbols = [*piece[:-1], piece[-1] + self.end]
        ids = [self.vocab[symbol] for symbol in symbols if symbol in self.vocab]
        after, before, queue = [*range(1, len(ids) + 1)], [*range(-1, len(ids) - 1)], []

        def offer(i: int) -> None:
            if i >= 0 and after[i] < len(ids):
                pair = ids[i], ids[after[i]]
                if pair in self.ranks:
                    heapq.heappush(queue, (self.ranks[pair][0], i, pair))

        for i in range(len(ids) - 1):
            offer(i)
        while queue:
            _, i, pair = heapq.heappop(queue)
            j = after[i]
            if j < len(ids) and (ids[i], ids[j]) == pair:
                ids[i], ids[j], after[i] = self.ranks[pair][1], -1, after[j]
                if after[j] < len(ids):
                    before[after[j]] = i
                offer(before[i])
                offer(i)
        return [number for number in ids if number >= 0]


def compile_lexicon(words: dict[bytes, bytes]) -> dict[str, np.ndarray]:
    """A minimal acyclic transducer from words to their ids, as arrays.

    ``edges`` holds state * 256 + byte in ascending order, ``targets`` the states
    they lead to and ``passed`` how many words come earlier at that fork;
    the sum over a word's edges is its number.  The last state is the start.
    Word k has the bytes of ``ids`` from ``starts[k]`` to ``starts[k + 1]``.
    """
    states: dict[tuple, int] = {}
    open_states, last = [[False, []]], b""
    order = sorted(words)
    for word in chain(order, [b""]):
        shared = next((i for i, (a, b) in enumerate(zip(last, word, strict=False)) if a != b), min(len(last), len(word)))
        while len(open_states) > shared + 1:  # what follows these states is known, so equal ones become one
            final, edges = open_states.pop()
            state = states.setdefault((final, tuple(edges)), len(states))
            open_states[-1][1].append((last[len(open_states) - 1], state))
        open_states += [[False, []] for _ in word[shared:]]
        open_states[-1][0] |= bool(word)
        last = word
    held, edges, targets, passed, finals = [], [], [], [], []
    for state, (final, leaving) in enumerate(chain(states, [(False, tuple(open_states[0][1]))])):
        n = int(final)
        for byte, target in leaving:
            edges.append(state * 256 + byte)
            targets.append(target)
            passed.append(n)
            n += held[target]
        held.append(n)
        finals.append(final)
    ids = [words[word] for word in order]
    return {
        "edges": np.array(edges, np.int64), "targets": np.array(targets, np.int64), "passed": np.array(passed, np.int64),
        "finals": np.array(finals, np.uint8), "starts": np.cumsum([0, *map(len, ids)]), "ids": np.frombuffer(b"".join(ids), np.uint8),
    }


def write_lexicon(arrays: dict[str, np.ndarray], path: str) -> str:
    fs, inner = file_system(path)
    fs.create_dir(inner.rsplit("/", 1)[0])
    columns = [pa.array([array.tobytes()], pa.large_binary()) for array in arrays.values()]
    table = pa.record_batch([*columns, pa.array([json.dumps({k: a.dtype.str for k, a in arrays.items()})])], names=[*arrays, "types"])
    with fs.open_output_stream(inner) as sink, pa.ipc.new_file(sink, table.schema) as file:
        file.write_batch(table)
    return path


class Lexicon:
    """A compiled lexicon, mapped into memory where the file is local."""

    def __init__(self, path: str):
        fs, inner = file_system(path)
        batch = pa.ipc.open_file(fs.open_input_file(inner)).get_batch(0)
        types = json.loads(batch["types"][0].as_py())
        for name, dtype in types.items():
            setattr(self, name, np.frombuffer(batch[name][0].as_buffer(), dtype))
        self.raw = memoryview(self.ids)

    def find(self, words: list[bytes]) -> list[memoryview | None]:
        """The ids of each word, or None where the lexicon lacks it."""
        sizes = np.array([len(word) for word in words])
        near = np.flatnonzero((sizes > 0) & (sizes <= LONGEST))
        found: list[memoryview | None] = [None] * len(words)
        if not len(near) or not len(self.edges):
            return found
        sizes = sizes[near]
        letters = np.array([words[i] for i in near.tolist()], dtype=f"S{LONGEST}").view(np.uint8).reshape(-1, LONGEST)
        state, number = np.full(len(near), len(self.finals) - 1), np.zeros(len(near), np.int64)
        on = np.arange(len(near))
        for k in range(int(sizes.max())):
            on = on[sizes[on] > k]
            wanted = state[on] * 256 + letters[on, k]
            edge = np.minimum(np.searchsorted(self.edges, wanted), len(self.edges) - 1)
            there = self.edges[edge] == wanted
            state[on[~there]] = -1
            on, edge = on[there], edge[there]
            state[on] = self.targets[edge]
            number[on] += self.passed[edge]
        whole = np.flatnonzero((state >= 0) & (self.finals[state] == 1))
        number = number[whole]
        for i, a, b in zip(near[whole].tolist(), self.starts[number].tolist(), self.starts[number + 1].tolist(), strict=True):
            found[i] = self.raw[a:b]
        return found


def _words(text: str) -> list[bytes]:
    raw = text.encode()
    return (raw if any(accent in raw for accent in _ACCENTS) else raw.lower()).split()


def frequent_words(docs: DataFrame, most: int) -> DataFrame:
    """At most ``most`` words of the whole corpus as column ``word``, the most frequent ones.

    Counts are put into classes an eighth of a doubling wide, and whole classes are taken
    as long as they fit, so no task has to put all words in order.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for text in batch["text"]:
                counts.update(_words(text.as_py() or ""))
            counts = {word: n for word, n in counts.items() if len(word) <= LONGEST}
            yield pa.record_batch({"word": pa.array([*counts], pa.binary()), "n": pa.array([*counts.values()], pa.int64())})

    words = docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = stored(words.select("word", F.floor(8 * F.log2("n")).alias("class")), "words")
    classes = words.groupBy("class").count()  # a few hundred rows, however large the corpus
    so_far = F.sum("count").over(Window.orderBy(F.desc("class")))
    least = classes.withColumn("words", so_far).where(F.col("words") <= most).agg(F.min("class")).first()[0]
    return words.where(F.lit(False) if least is None else F.col("class") >= least).select("word")


@lru_cache(maxsize=2)
def _merges(text: str) -> Merges:
    return Merges(text)


@lru_cache(maxsize=2)
def _lexicon(path: str) -> Lexicon:
    return Lexicon(path)


def encode_texts(texts: Iterable[str], merges: Merges, lexicon: Lexicon) -> list[bytes]:
    """Ids of each whole text, as little-endian 32-bit integers."""
    parts, whole = [], []
    for text in texts:
        own, end = [], 0
        for mark in merges.special.finditer(text) if merges.special else ():
            own += [_words(text[end : mark.start()]), merges.added[mark.group()]]
            end = mark.end()
        parts.append([*own, _words(text[end:] if end else text)])
    words = [*set().union(*(part for own in parts for part in own if isinstance(part, list)))]
    ids = dict(zip(words, lexicon.find(words), strict=True))
    unseen = [word for word, found in ids.items() if found is None]
    ids |= zip(unseen, merges.encode(unseen), strict=True)
    for own in parts:
        whole.append(b"".join(b"".join(map(ids.__getitem__, part)) if isinstance(part, list) else part.to_bytes(4, "little") for part in own))
    return whole


def encode(docs: DataFrame, tokenizer: str, most: int = WORDS) -> DataFrame:
    """Token ids of each row of ``docs``: ``doc_id`` and ``ids``, little-endian 32-bit integers.

    The ids are those that the ``tokenizers`` library gives for the tokenizer file,
    without special tokens added.  Null texts count as empty; empty and blank
    texts have no ids.  Repeated rows are answered alike; other columns are ignored.  A tokenizer
    of another kind than ``Merges`` takes raises an error.
    """
    text = tokenizer_file(docs.sparkSession, tokenizer)
    _merges(text.value)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges = _merges(text.value)
        for batch in batches:
            yield pa.record_batch({"word": batch["word"], "ids": pa.array(merges.encode(batch["word"].to_pylist()), pa.binary())})

    known = {bytes(row.word): bytes(row.ids) for row in frequent_words(docs, most).mapInArrow(merge, "word binary, ids binary").collect()}
    path = write_lexicon(compile_lexicon(known), f"{fresh_path(docs.sparkSession, 'lexicon')}/{uuid.uuid4().hex}.arrow")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merges, lexicon = _merges(text.value), _lexicon(path)
        for batch in batches:
            begin, texts, chars = 0, [], 0
            for row, value in enumerate(batch["text"], start=1):
                texts.append(value.as_py() or "")
                chars += len(texts[-1])
                if chars >= CHARS_AT_ONCE or row == batch.num_rows:
                    ids = encode_texts(texts, merges, lexicon)
                    yield pa.record_batch({"doc_id": batch["doc_id"][begin:row], "ids": pa.array(ids, pa.binary())})
                    begin, texts, chars = row, [], 0

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scan, "doc_id long, ids binary")


def decode(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids``) with ``text``, the tokens joined by spaces, special ones included."""
    tokens = Merges(tokenizer_file(encoded.sparkSession, tokenizer).value).tokens
    names = encoded.sparkSession.sparkContext.broadcast([tokens.get(k, "") for k in range(max(tokens, default=-1) + 1)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = names.value.__getitem__
        for batch in batches:
            for k in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(k, ROWS_AT_ONCE)
                texts = [" ".join(map(name, np.frombuffer(ids.as_buffer(), "<u4").tolist())) for ids in part["ids"]]
                yield pa.record_batch({"doc_id": part["doc_id"], "ids": part["ids"], "text": pa.array(texts, pa.string())})

    return encoded.select("doc_id", "ids").mapInArrow(scan, "doc_id long, ids binary, text string")
