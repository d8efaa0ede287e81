"""From raw documents to training tokens, in five stages.

1. Quality rules drop documents that are too short, repeat themselves or read unlike
   trusted text.
2. Near-duplicate detection keeps one document of each group of copies.
3. The secret scan replaces passwords, keys and tokens in the texts.
4. Mixing takes every source's share of words; a document of a wanted source can come
   twice, so a doc_id can repeat from here on.
5. Encoding turns texts into the token ids of a byte-level BPE vocabulary.

Every stage but the last returns the columns of ``documents``, with ``n_chars`` brought
up to date where texts changed. Each stage's result is stored before the next one
reads it, so a lost executor costs at most one stage, and no text is processed twice.

Defined cases: null and empty texts fail the quality rules; very long texts go through
whole. Of equal documents the one with the smallest id stays. An empty table gives an
empty result with the same columns. Columns of other names, also such as stages use
themselves, are carried along unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cropspark.llm import byte_bpe, mixing, near_duplicates, quality_rules, secret_scan
from cropspark.session import work_dir
from cropspark.sources.tables import read_table


def _with_lengths(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    model = quality_rules.fit(docs, quality_rules.trusted_ids(spark, tables_dir))
    return quality_rules.keep_good(docs, model)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return near_duplicates.keep_one(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return _with_lengths(secret_scan.redact(docs, secret_scan.dismissal_limits(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    return _with_lengths(mixing.mixed_texts(docs))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    encoded = byte_bpe.encode_texts(docs, byte_bpe.read_rank_file()).drop("text")
    return encoded.withColumn("n_tokens", (F.octet_length("tokens") / 4).cast("long"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", keep_one_of_each),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, path = read_table(spark, tables_dir, "documents"), work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{number}")
        docs = spark.read.parquet(f"{path}/{number}")
    return docs
