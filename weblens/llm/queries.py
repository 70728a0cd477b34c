"""The corpus operators applied to the tables of a folder.

Each function takes a session and the folder, and reduces what its operator
writes or returns to a digest of one row per document, page, piece or pair.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm import bpe_lexicon, language, licenses, mixing, neighbours, packing, quality_rules, simhash, token_files, toxicity, web_archive, whitening
from weblens.llm.common import held_out
from weblens.sources.files import fresh_path
from weblens.sources.lines import load_table

#: Ids that end a document in token files and in packed sequences.
END_OF_FILE_DOCUMENT, END_OF_PACKED_DOCUMENT = 2, 0
SEQUENCE = 2048
#: Documents with this score or more are toxic.
TOXIC = 0.7


def tokenizer_path(folder: str | None = None) -> str:
    """The word tokenizer in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_id_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as files of equal-length sequences and read each document's ids back."""
    docs = load_table(spark, tables_dir, "documents")
    files = token_files.write_token_files(docs, fresh_path(spark, "sequences"), tokenizer_path(), END_OF_FILE_DOCUMENT, SEQUENCE)
    return token_files.read_token_digests(files)


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    vectors = load_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    return neighbours.nearest_neighbours(vectors, F.col("id") % 50 == 0)


def quality_votes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document by the weighed votes of the quality rules."""
    judged = quality_rules.judge(load_table(spark, tables_dir, "documents"), keep=["doc_id"])
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc.doc_id", *[f"m.{name}" for name in counts], "base_failed", "kept", "p_good")


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licenses that each document names."""
    return licenses.find_licenses(load_table(spark, tables_dir, "documents"))


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model of toxic sentences learned from two thirds of the labels."""
    docs, labels = load_table(spark, tables_dir, "documents"), load_table(spark, tables_dir, "labels")
    model = toxicity.train(docs, labels, ~held_out(F.col("doc_id")))
    scored = toxicity.score(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "sentences")


def web_page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages into seekable archives and read every record back."""
    index = web_archive.write_bundles(load_table(spark, tables_dir, "pages"), fresh_path(spark, "archive"))
    return web_archive.read_bundles(index)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    mixed = mixing.mix(load_table(spark, tables_dir, "documents"), keep=["doc_id"])
    return mixed.select("doc.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the token ids of all documents into sequences of 2,048."""
    pieces = packing.split_documents(load_table(spark, tables_dir, "documents"), tokenizer_path(), END_OF_PACKED_DOCUMENT, SEQUENCE)
    return packing.pack(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE)


def simhash_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document and group those that differ in two bits or fewer."""
    found = simhash.near_duplicates(load_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict every document's language with a model learned from two thirds of the documents."""
    docs = load_table(spark, tables_dir, "documents")
    found = language.identify(docs, language.train(docs, ~held_out(F.col("doc_id"))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding on the eight leading components of all, scaled to equal strength."""
    vectors = load_table(spark, tables_dir, "embeddings").select(F.col("vec_id").alias("id"), F.col("embedding").alias("vector"))
    found = whitening.whiten(vectors, 8).withColumn("of", F.explode(F.arrays_zip("whitened", "explained", F.sequence(F.lit(1), F.size("whitened")).alias("component"))))
    return found.select(F.col("id").alias("vec_id"), "of.component", "n", "deviation", "of.whitened", "of.explained", "identity_error")


def encoded_and_decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    ids = bpe_lexicon.encode(load_table(spark, tables_dir, "documents"), tokenizer_path())
    decoded = bpe_lexicon.decode(ids, tokenizer_path())
    n_tokens = (F.octet_length("ids") / 4).cast("long")
    return decoded.select("doc_id", n_tokens.alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))
