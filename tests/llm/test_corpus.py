"""The corpus operators against brute force, exact round trips and held-out labels, on small made-up rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from weblens.llm import language, licenses, mixing, neighbours, packing, queries, quality_rules, simhash, token_files, tokens, toxicity, web_archive
from weblens.llm.common import held_out
from weblens.sources.files import fresh_path

WORDS = "amber birch cedar delta ember fjord grove heath islet joust knoll larch".split()
#: Made up: null, empty, blank, tiny, repeated and long texts.
ODD = [None, "", " \n\t", "one", "two words", "Same text. " * 9, "Same text. " * 9, "x" * 5000, "ünï cödé, A.B!", "a\0b <|endoftext|>", "H̱ ΣΑΣ."]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS, n))


@pytest.fixture(scope="module")
def docs(spark):
    rng = np.random.default_rng(5)
    texts = ODD + [sentence(rng, int(n)) for n in rng.integers(1, 900, 60)]
    rows = [(i, text, "en" if i % 7 else None, None if i % 5 == 0 else f"s{i % 4}", i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long").repartition(3)


@pytest.fixture(scope="module")
def ids():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(queries.tokenizer_path())
    return lambda text, end: [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def crc(values):
    return zlib.crc32(np.array(values, "<u4").tobytes())


def empty(docs):
    return docs.where(F.lit(False))


def test_token_files_hold_every_id_in_order(spark, docs, ids):
    files = token_files.write_token_files(docs, fresh_path(spark, "test"), queries.tokenizer_path(), 2, length=16)
    found = {r.doc_id: r for r in token_files.read_token_digests(files).collect()}
    start = 0
    for row in docs.orderBy("doc_id").collect():
        expected = ids(row.text, 2)
        assert tuple(found[row.doc_id])[1:] == (start, len(expected), crc(expected))
        start += len(expected)
    first = files.orderBy("shard").first()
    sequences = token_files.SequenceFile(f"{first.file}.arrow")
    last, mask = sequences.sequence((first.n_tokens - 1) // 16)
    assert len(last) == 16 and sum(mask.to_pylist()) == (first.n_tokens - 1) % 16 + 1
    assert token_files.write_token_files(empty(docs), fresh_path(spark, "test"), queries.tokenizer_path(), 2).count() == 0


def test_packing_keeps_all_ids_without_gaps(docs, ids):
    packed = packing.pack(packing.split_documents(docs.union(docs.limit(4)), queries.tokenizer_path(), 0, 64), 64).collect()
    for row in docs.collect():
        pieces = sorted((r.piece, r.start, r.ids) for r in packed if r.doc_id == row.doc_id)
        assert {p[1] % 64 for p in pieces} == {0}
        whole = b"".join(dict((p, i) for p, _, i in pieces)[k] for k in range(pieces[-1][0] + 1))
        assert whole == np.array(ids(row.text, 0), "<u4").tobytes()
    sequences = defaultdict(list)
    for r in packed:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= 1.02 * sum(r.length for r in packed) / 64 + 1
    assert packing.pack(packing.split_documents(empty(docs), queries.tokenizer_path(), 0, 64), 64).count() == 0


@pytest.mark.parametrize("seed", range(40))
def test_dominating_bins_keep_the_least_number(seed):
    def least(items, capacity, bins=()):
        if not items:
            return len(bins)
        best = len(bins) + len(items)
        for k in range(len(bins)):
            if bins[k] + items[0] <= capacity and bins[k] not in bins[:k]:
                best = min(best, least(items[1:], capacity, bins[:k] + (bins[k] + items[0],) + bins[k + 1 :]))
        return min(best, least(items[1:], capacity, (*bins, items[0])))

    rng = np.random.default_rng(seed)
    items = sorted(rng.integers(2, 20, 8).tolist(), reverse=True)
    left = Counter(items)
    fixed = sum(times for _, times in packing.dominating_bins(left, 20))
    assert fixed + least(sorted(left.elements(), reverse=True), 20) == least(items, 20)


def brute_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(1)
    base = int(rng.integers(1 << 62))
    values = {base} | {base ^ 1 << int(a) ^ 1 << int(b) for a, b in rng.integers(0, 62, (150, 2))} | {int(x) for x in rng.integers(0, 1 << 62, 50)}
    near = {v: {w for w in values if (v ^ w).bit_count() <= 2} for v in values}
    expected = {}
    for v in sorted(values):
        reached, waiting = set(), [v]
        while waiting:
            if (x := waiting.pop()) not in reached:
                reached.add(x)
                waiting += near[x]
        expected[v] = min(reached)
    frame = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    for paired in (5, 1000):  # most lists are long, or none is
        monkeypatch.setattr(simhash, "PAIRED", paired)
        found = {r.node: r.component for r in simhash.connected_components(simhash.near_links(frame)).collect()}
        assert {v: found.get(v, v) for v in values} == expected


def test_one_document_of_each_group_stays(docs):
    found = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    for row in docs.collect():
        assert found[row.doc_id].fingerprint % (1 << 64) == brute_fingerprint(row.text)
    assert {found[i].component_id for i in (0, 1, 2)} == {0} and found[6].component_id == 5
    kept = simhash.drop_near_duplicates(docs.union(docs))
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in found.values()})
    assert simhash.drop_near_duplicates(empty(docs)).count() == 0


def test_quality_measures_match_plain_counting(spark, docs):
    more = [(900, "a b c d e f g h i " * 3 + "\nx\nx\n\nx", "en", "s", 1), (901, "p q r s t u v w | " * 2 + "# $ end", "en", "s", 1)]
    rows = docs.union(spark.createDataFrame(more, docs.schema))
    found = {r.doc.doc_id: r.m for r in quality_rules.measures(rows).collect()}
    for row in rows.collect():
        text = row.text or ""
        words = [w.decode() for w in text.encode().split()]
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        lines = [line for line in text.split("\n") if line.encode().split()]
        expected = (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered))
        assert tuple(found[row.doc_id])[:5] == expected


def test_quality_votes_drop_junk_only(spark, docs):
    rng = np.random.default_rng(2)
    good = [(i, ". ".join(sentence(rng, 9).capitalize() for _ in range(12)) + ".") for i in range(60)]
    junk = [(100 + i, " ".join(f"{w}$$$ |" for w in sentence(rng, 80).split())) for i in range(12)]  # made-up junk
    kept = {r.doc.doc_id for r in quality_rules.judge(spark.createDataFrame(good + junk, "doc_id long, text string")).where("kept").collect()}
    assert kept == set(range(60))
    assert quality_rules.judge(empty(docs)).count() == 0


def test_licenses_are_found_whole(spark, docs):
    rng = np.random.default_rng(3)
    rows = [(name, f"{sentence(rng, 40)}\n{notice}\n{sentence(rng, 40)}") for name, notice in licenses.NOTICES.items()]
    rows += [(None, "Licensed under nothing at all, version 3."), (None, None), (None, "")]
    for row in licenses.find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect():
        assert row.licenses == ([row.doc_id] if row.doc_id else [])
    assert licenses.find_licenses(empty(docs)).count() == 0


def test_licenses_equal_a_plain_scan_of_all_documents(spark, sf_small):
    def shingled(text):
        words = [w for w in (w.strip(licenses.PUNCTUATION) for w in re.split(f"[{licenses.SPACES}]+", (text or "").lower())) if w]
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()

    known = [(name, shingled(text), 1.0, set()) for name, text in licenses.NOTICES.items()]
    known += [(name.split("_")[0], shingled(text), licenses.CONTAINED, set().union(*map(shingled, licenses.TELLING.get(name, [])))) for name, text in licenses.TEXTS.items()]
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    texts = {row.doc_id: shingled(row.text) for row in docs.collect()}
    want = {doc_id: sorted({name for name, own, share, telling in known if len(own & text) >= share * len(own) and telling <= text}) for doc_id, text in texts.items()}
    assert {row.doc_id: row.licenses for row in licenses.find_licenses(docs).collect()} == want
    assert any(want.values())


def test_token_files_hold_ids_of_large_vocabularies(spark, tmp_path):
    from tokenizers import Tokenizer, models, pre_tokenizers

    words = ["[UNK]", "the", "The", *(f"w{i}" for i in range(3, 70_000))]
    tokenizer = Tokenizer(models.WordLevel({word: i for i, word in enumerate(words)}, unk_token="[UNK]"))
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(tmp_path / "large.json"))
    docs = spark.createDataFrame([(1, "w5 w69999 w65536")], "doc_id long, text string")
    files = token_files.write_token_files(docs, fresh_path(spark, "test"), str(tmp_path / "large.json"), 2, length=16)
    assert token_files.read_token_digests(files).first().ids_crc32 == crc([5, 69_999, 65_536, 2])


def test_license_texts_and_headers_are_told_apart(spark):
    rng = np.random.default_rng(8)
    commented = lambda text: "".join(f" * {line}\n" for line in text.splitlines())
    rows = [(name.split("_")[0], f"{sentence(rng, 43)}\n{commented(text)}\n{sentence(rng, 40)}") for name, text in licenses.TEXTS.items()]
    rows += [("cc-by-4.0", "Made-up photo, licensed under CC BY 4.0, see below"), (None, "Licensed under the GNU General Public License, version 2.")]
    found = licenses.find_licenses(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert [row.licenses for row in found] == [[name] if name else [] for name, _ in rows]


def test_license_bands_meet_for_windows_that_share_six_of_ten(spark):
    rng = np.random.default_rng(11)
    rows = [(h[:8].tolist(), h[2:].tolist()) for h in rng.integers(-(1 << 63), 1 << 63, (4000, 10))]
    frame = spark.createDataFrame(rows, "a array<long>, b array<long>")
    assert frame.where(~F.arrays_overlap(licenses.bands(F.col("a"), 8), licenses.bands(F.col("b"), 8))).count() <= 12


def test_toxic_sentences_are_learned_from_documents(spark):
    rng = np.random.default_rng(4)
    insult = lambda: f"{sentence(rng, 4)} gnarfing {sentence(rng, 3)}"  # a made-up insult
    rows = [(i, ". ".join([sentence(rng, 9), insult() if i % 4 == 0 else sentence(rng, 9), sentence(rng, 9)]), int(i % 4 == 0)) for i in range(400)]
    frame = spark.createDataFrame([*rows, (None, None, None), (1000, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.train(frame.select("doc_id", "text"), frame.select("doc_id", "toxic"), ~held_out(F.col("doc_id")))
    scored = {r.doc_id: r for r in toxicity.score(frame, model).collect()}
    for doc_id, _, toxic in rows:
        assert (scored[doc_id].score >= 0.7) == bool(toxic)
        assert not toxic or all("gnarfing" in s for s in scored[doc_id].sentences)
    assert scored[1000].score == 0 and toxicity.drop_toxic(frame, model, 0.7).count() == 302


def test_languages_of_unseen_documents(spark):
    rng = np.random.default_rng(6)
    parts = {"xa": ["ka", "lo", "mi", "nu"], "xb": ["sch", "ung", "ver", "keit"]}
    word = lambda lang: "".join(rng.choice(parts[lang], 3))
    rows = [(i, " ".join(word(lang) for _ in range(12)), lang) for i, lang in enumerate(["xa", "xb"] * 100)]
    frame = spark.createDataFrame([*rows, (500, None, "xa"), (501, "12 !", "xb"), (502, "kalo", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in language.identify(frame, language.train(frame, ~held_out(F.col("doc_id")))).collect()}
    assert all(found[i].lang_pred == lang and 0 <= found[i].score <= 1 for i, _, lang in rows)
    assert found[500].lang_pred == found[501].lang_pred == "und" and found[502].lang_pred == "xa"
    assert language.identify(frame, language.train(empty(frame), F.lit(True))).where("lang_pred <> 'und'").count() == 0


def test_archives_give_back_every_page(spark):
    large, small = "<p>" + "é" * 100, "<p>tiny"
    pages = [(5, "http://a/\r\nX: y", large), (3, None, large), (9, "u", large), (4, "u", small), (6, "u", small), (7, "u", None), (8, "u", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    index = web_archive.write_bundles(frame, fresh_path(spark, "test"))
    found = {r.page_id: tuple(r)[1:] for r in web_archive.read_bundles(index).collect()}
    for page_id, _, html in pages:
        payload, again = (html or "").encode(), html == large and page_id != 3
        assert found[page_id] == (len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if again else "response", 3 if again else None)
    for row in index.collect():
        record = web_archive.Bundle(row.bundle).record(row.frame, row.offset, row.length)
        assert record.page_id == row.page_id
    assert web_archive.read_bundles(web_archive.write_bundles(empty(frame), fresh_path(spark, "test"))).count() == 0


def test_mix_meets_its_targets(docs):
    rows = mixing.mix(docs.drop("size")).collect()
    assert len(rows) == docs.count() and rows == mixing.mix(docs.drop("size")).collect()
    sizes = defaultdict(int)
    for r in rows:
        sizes[r.doc.source] += r.size
    names = sorted(sizes, key=lambda s: (s is None, s))
    weights = {s: 1 + i % 3 for i, s in enumerate(names)}
    target, open_ = {}, set(names)
    while True:  # give out by weight, fix those above their limit, and share the rest again
        rest = sum(sizes.values()) - sum(target.values())
        given = {s: rest * weights[s] / sum(weights[x] for x in open_) for s in open_}
        over = {s for s in open_ if given[s] > 3 * sizes[s]}
        target |= {s: 3 * sizes[s] for s in over}
        open_ -= over
        if not over:
            target |= given
            break
    for s in names:
        own = [r for r in rows if r.doc.source == s]
        assert own[0].target == pytest.approx(target[s]) and max(r.copies for r in own) <= 3
        assert abs(sum(r.size * r.copies for r in own) - target[s]) <= max(r.size for r in own) / 2 + 1
    assert mixing.mix(empty(docs)).count() == 0


def test_mix_is_a_pareto_order_sample(spark, docs):
    """Per source: whole copies first, then documents by random odds over inclusion odds until the target is reached."""
    found = mixing.mix(docs.union(docs.limit(5)), seed=3).withColumn("hash", F.xxhash64("doc.doc_id", F.lit(3))).collect()
    for source in {row.doc.source for row in found}:
        rows = [row for row in found if row.doc.source == source and row.size]
        if not rows:
            continue
        whole, taken = int(rows[0].target / rows[0].source_size + 1e-9), 0
        left = rows[0].target - whole * rows[0].source_size

        def odds(row):
            u = (((row.hash % (1 << 64)) >> 11) + 0.5) / (1 << 53)
            return u / (1 - u) / (row.size / (row.size + mixing.SHORT))

        for row in sorted(rows, key=lambda row: (odds(row), row.doc.doc_id, -row.copies)):
            assert row.copies == whole + (taken + row.size / 2 < left)
            taken += row.size


def test_neighbours_reach_their_recall(spark):
    rng = np.random.default_rng(7)
    vectors = np.concatenate([rng.normal(size=(1500, 8)), np.tile(rng.normal(size=8), (300, 1))])  # the last ones are all equal
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5050, [0.0] * 8), (5100, [float("nan")] * 8), (5150, [1.0])]
    frame = spark.createDataFrame(rows, "id long, vector array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest_neighbours(frame, F.col("id") % 50 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append(r.vec_id)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1800, 50):
        close = np.round(unit @ unit[q], 12)
        close[q] = -2
        hits += len(set(np.lexsort((np.arange(1800), -close))[:5]) & set(found[q]))
    assert set(found) == set(range(0, 1800, 50)) and hits >= 0.9 * 5 * 36
    assert neighbours.nearest_neighbours(empty(frame), F.lit(True)).count() == 0


def test_repeated_vectors_count_once(spark):
    rng = np.random.default_rng(9)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rng.normal(size=(60, 8)))], "id long, vector array<double>")
    nearest = lambda rows: sorted(map(tuple, neighbours.nearest_neighbours(rows, F.col("id") % 20 == 0).collect()))
    assert nearest(frame.union(frame.where("id < 30"))) == nearest(frame)
    assert len(nearest(frame)) == 3 * 5


def test_lone_vectors_have_all_neighbours(spark):
    rng = np.random.default_rng(10)
    groups = np.repeat(np.eye(8)[:4], 400, axis=0)  # nearly all vectors lie in four groups of equal ones
    vectors = np.concatenate([groups, -np.eye(8)[4:7] + rng.normal(size=(3, 8)) / 100])
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id long, vector array<double>")
    found = neighbours.nearest_neighbours(frame, (F.col("id") % 10 == 0) | (F.col("id") > 1600), calibrated_on=20).groupBy("query_id").count()
    assert {row["count"] for row in found.collect()} == {5} and found.count() == 163


def test_pipeline_drops_copies_and_packs_the_rest(spark):
    corpus_pipeline = pytest.importorskip("corpus_pipeline")
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept and kept <= ids
        ids = kept
    assert {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, docs, folder).select("doc_id").collect()} == ids


def test_word_cache_is_left_aside_where_words_depend_on_spaces(ids):
    other = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(other, encoding="utf-8") as file:
        assert not tokens.word_cache(file.read()).usable


def test_words_are_encoded_as_in_the_whole_text():
    """Random strings of letters, marks, accents and special characters."""
    draw = random.Random(5)
    parts = [*"abcXYZ019", *tokens.MARKS, *"'< \n\0", "é", "\u0301", "ß", "'s", "'ll", "\u4e2d", "\u00a0", "\U0001f600", "the", "<|endoftext|>"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 50))) for _ in range(5000)]
    cache = tokens.word_cache(Path(queries.tokenizer_path()).read_text())
    assert cache.usable
    assert cache.encode(texts) == [tokens.whole(cache.tokenizer, text) for text in texts]


def test_signs_without_letters_have_no_language(spark):
    rows = [(i, f"{word} " * 9, word[:2]) for i, word in enumerate(["the", "und", "les"] * 20)]
    rows += [(7, "the " * 9, "th")] * 300  # the same row delivered again and again counts once
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.train(docs, F.lit(True))
    assert language.train(docs.distinct(), F.lit(True)).scores.tolist() == model.scores.tolist()
    signs = spark.createDataFrame([(0, "½ ² 12 ①"), (1, "_ !"), (2, "½ the")], "doc_id long, text string")
    assert [row.lang_pred for row in language.identify(signs, model).orderBy("doc_id").collect()] == ["und", "und", "th"]


def test_pieces_may_have_any_column_names(spark):
    pieces = spark.createDataFrame([(3, "a", 1, 9), (5, "b", 2, 9)], "length long, place string, offset long, sequence_id long")
    packed = packing.pack(pieces, 8)
    assert packed.columns == ["length", "place", "sequence_id", "offset"]
    assert sorted((row.place, row.sequence_id) for row in packed.collect()) == [("a", 0), ("b", 0)]


def test_cosines_of_huge_and_tiny_vectors():
    a, b = np.array([3.0, 4.0]), np.array([4.0, 3.0])
    assert {neighbours.cosine(a * x, b * y) for x in (1.0, 2.0**700, 2.0**-700) for y in (1.0, 2.0**800)} == {0.96}


def test_no_documents_give_no_scores(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    model = toxicity.train(empty(docs), labels, F.lit(True))
    assert toxicity.score(empty(docs), model).count() == 0 and toxicity.score(docs, model).count() == docs.count()
