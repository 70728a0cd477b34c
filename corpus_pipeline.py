"""From raw documents to packed training sequences, in five stages.

``run(spark, tables_dir)`` applies ``STAGES`` to the table ``documents`` of a
folder.  Every stage works on all rows that the stage before it kept; each
result is written to the shared folder and read again, so a run that loses an
executor goes on from the last stage.

Documents with a null or empty text have no words, so the quality rules reject
them.  A null source is a source of its own.  Repeated rows are copies, of which
the third stage keeps one.  Without documents the result is empty.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weblens.llm import mixing, packing, quality_rules, simhash, toxicity
from weblens.llm.common import held_out, stored
from weblens.llm.queries import END_OF_PACKED_DOCUMENT, SEQUENCE, TOXIC, tokenizer_path
from weblens.sources.lines import load_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return quality_rules.judge(docs).where("kept").select("doc.*")


def keep_civil(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that do not score as toxic."""
    model = toxicity.train(docs, load_table(spark, tables_dir, "labels"), ~held_out(F.col("doc_id")))
    return toxicity.drop_toxic(docs, model, TOXIC)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Every document as often as the mix of sources takes it."""
    mixed = mixing.mix(docs).where("copies > 0")
    return mixed.select("doc", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("doc.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids in pieces, each with its place in a sequence of 2,048."""
    return packing.pack(packing.split_documents(docs, tokenizer_path(), END_OF_PACKED_DOCUMENT, SEQUENCE), SEQUENCE)


STAGES = [
    ("quality_rules", keep_good),
    ("toxicity", keep_civil),
    ("near_duplicates", keep_one_of_each),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The packed pieces of all documents that the stages keep."""
    docs = load_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"pipeline-{name}")
    return docs
