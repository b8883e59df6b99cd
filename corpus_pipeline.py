"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input directory. Its result is materialized
as Parquet in the shared directory, so losing an executor never triggers recomputation of an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.llm import language, packing, pii, quality, simhash
from heliovane.llm.queries import WORD_TOKENIZER_FILE, read_table, tokenizer_file
from heliovane.session import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base quality rules or a rule learned from the labels.

    Null and empty texts fail the base rules, and texts are never truncated. Duplicate rows get the same result, all
    columns pass through with nulls preserved, and empty input yields empty output.
    """
    return quality.filter_by_quality(
        docs, quality.fit_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    )


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that contain no letters or are far from every language learned from the ``lang`` labels.

    Null and empty texts are dropped, while a null ``lang`` or id only excludes a row from training. Texts are never
    truncated. Duplicate rows get the same result, all columns pass through, and empty input yields empty output.
    """
    return language.filter_known_languages(docs, language.fit_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each group of identical texts, near-duplicates and duplicate rows.

    Null and empty texts form one group, null ids sort last, and ties are broken by a hash of the text. Texts are
    hashed without truncation, all columns pass through, and empty input yields empty output.
    """
    return simhash.drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders, leaving texts without PII unchanged.

    All rows are preserved, including duplicates and those with null or empty text. Texts are scanned without
    truncation, other columns except ``n_chars`` pass through, and empty input yields empty output.
    """
    return pii.redact_personal_data(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids, their checksum, and its sequence and offset.

    A null or empty text yields only the end token, long texts are split into several chunks, and duplicate rows are
    packed separately. Other columns are dropped, and empty input yields empty output.
    """
    chunks = packing.tokenize_and_chunk(docs, tokenizer_file(WORD_TOKENIZER_FILE))
    return packing.pack_pieces(chunks.withColumn("ids_crc32", F.crc32("token_ids")))


STAGES = [
    ("quality_rules", filter_quality),
    ("language_id", filter_language),
    ("simhash_near_dedup", deduplicate),
    ("pii", redact),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. Empty input yields empty output."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
