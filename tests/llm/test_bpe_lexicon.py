"""Encoding and decoding against the tokenizers library, and the lexicon against a dictionary."""

import json
import random
import uuid

import numpy as np
import pytest
from tokenizers import Tokenizer

from weblens.llm import bpe_lexicon, queries

#: Made up: odd spaces, special tokens in texts, accents of their own, other scripts and long words.
ODD = [None, "", " \n\t", "a<|endoftext|>B c", "<|ENDOFTEXT|> <|startoftext|><|endoftext|>", "H̱ ΣΑΣ İstanbul K", "\0 a\0", "日本 语 don't we'll 's",
       "x" * 5000, "a b c\x85d\x1cq\x0be", "é É", "½²① 힣 ﬁ ǅ", "Same text. " * 9, "Same text. " * 9, "1234 5.6e7, (a+b)*c"]


@pytest.mark.parametrize("most", [0, 30, 50_000])
def test_ids_and_texts_are_those_of_the_library(spark, most):
    rng = random.Random(most)
    texts = ODD + [" ".join("".join(rng.choices("abcdeé,'A1", k=rng.randint(1, 9))) for _ in range(rng.randint(1, 300))) for _ in range(40)]
    docs = spark.createDataFrame([(i, text, "x") for i, text in enumerate(texts)], "doc_id long, text string, ids string").repartition(3)
    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    encoded = bpe_lexicon.encode(docs, queries.tokenizer_path(), most)
    found = bpe_lexicon.decode(encoded, queries.tokenizer_path()).collect()
    assert sorted(row.doc_id for row in found) == [*range(len(texts))]
    for row in found:
        ids = tokenizer.encode(texts[row.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.text == tokenizer.decode(ids, skip_special_tokens=False)


def test_no_documents_give_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe_lexicon.decode(bpe_lexicon.encode(docs, queries.tokenizer_path()), queries.tokenizer_path()).count() == 0


def test_lexicon_finds_its_words_only(tmp_path):
    rng = random.Random(1)
    words = ["".join(rng.choices("ab\0é", k=rng.randint(1, 7))).encode() for _ in range(900)]
    known = {word: bytes(rng.choices(range(256), k=4 * rng.randint(0, 3))) for word in words[:400]}
    path = bpe_lexicon.write_lexicon(bpe_lexicon.compile_lexicon(known), f"{tmp_path.as_uri()}/{uuid.uuid4().hex}.arrow")
    found = bpe_lexicon.Lexicon(path).find([*words, b"", b"a" * 99])
    assert [None if x is None else bytes(x) for x in found] == [known.get(word) for word in [*words, b"", b"a" * 99]]


def test_words_with_equal_ends_share_states():
    shared = bpe_lexicon.compile_lexicon({a + b: b"" for a in (b"walk", b"talk", b"jump") for b in (b"", b"s", b"ed", b"ing")})
    assert len(shared["finals"]) == 12  # the start, 3 within -alk, 3 within jump, and 5 that all endings share
    assert len(bpe_lexicon.compile_lexicon({})["edges"]) == 0


def test_other_tokenizers_are_refused():
    with open(queries.tokenizer_path(), encoding="utf-8") as file:
        spec = json.load(file)
    spec["model"]["ignore_merges"] = True
    with pytest.raises(ValueError):
        bpe_lexicon.Merges(json.dumps(spec))
