"""Queries that run each corpus operator with default settings on its full input table in a Parquet data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliovane.llm import (
    byte_pairs,
    chat,
    language,
    lm_scoring,
    packing,
    pii,
    quality,
    simhash,
    vector_search,
)
from heliovane.llm.batched_bpe import Codec, encode_texts
from heliovane.llm.pages.extraction import extract_main_text, fit_extractor
from heliovane.llm.pages.layouts import generate_labelled_pages
from heliovane.llm.pii_seeds import BASE_KINDS

WORD_TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_RANKS_FILE = "byte_bpe_50k.tiktoken"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: the TOKENIZER_DIR environment variable)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page using a model trained on synthetic layouts."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_extractor(generate_labelled_pages(spark)))


def target_similarity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference, targeting those labelled high-quality and non-toxic."""
    target = read_table(spark, data_dir, "labels").filter("quality = 1 AND toxic = 0")
    return lm_scoring.cross_entropy_difference(
        read_table(spark, data_dir, "documents"), target
    )


def chat_transcripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the roles in each conversation and render it for training."""
    return chat.format_conversations(read_table(spark, data_dir, "conversations"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's text statistics and whether it passes the base rules and those learned from the labels."""
    docs = read_table(spark, data_dir, "documents")
    return quality.evaluate_quality(
        docs, quality.fit_quality_rules(docs, read_table(spark, data_dir, "labels"))
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five embeddings by inner product for each embedding whose id is divisible by 50."""
    vectors = vector_search.quantize_embeddings(
        read_table(spark, data_dir, "embeddings")
    )
    return vector_search.find_nearest_neighbours(
        vector_search.build_index(vectors), vectors.filter("vec_id % 50 = 0")
    )


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed sequences, with a checksum of its token ids."""
    chunks = packing.tokenize_and_chunk(
        read_table(spark, data_dir, "documents"),
        tokenizer_file(WORD_TOKENIZER_FILE, tokenizer_dir),
    )
    return packing.pack_pieces(
        chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def token_round_trips(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte-level token count and digests of its token ids and decoded bytes."""
    ranks = byte_pairs.read_ranks(tokenizer_file(BYTE_RANKS_FILE, tokenizer_dir))
    return byte_pairs.encode_documents(
        read_table(spark, data_dir, "documents"), ranks, decode_again=True
    ).selectExpr(
        "doc_id",
        "length(token_ids) div 4 AS n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's span count per base PII kind, a digest of those spans, and its full list of spans."""
    doc_spans = pii.find_personal_data(read_table(spark, data_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return doc_spans.select(
        "doc_id",
        *(
            F.size(filter_spans(kind.name)).cast("long").alias(f"n_{kind.name}")
            for kind in BASE_KINDS
        ),
        F.sha2(
            format_spans(filter_spans(*(kind.name for kind in BASE_KINDS))), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are excluded from training and marked ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    predictions = language.identify_language(
        docs, language.fit_language_model(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text, using a ``tokenizer.json``."""
    codec = Codec.from_file(tokenizer_file(BYTE_TOKENIZER_FILE, tokenizer_dir))
    return encode_texts(
        read_table(spark, data_dir, "documents"), codec, round_trip=True
    ).selectExpr(
        "doc_id",
        "bigint(size(token_ids)) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS ARRAY<STRING>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
