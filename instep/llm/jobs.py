"""Predefined jobs over a directory containing the Parquet tables ``documents`` and ``pages``.

Each job applies one operator to a full table. Where the operator returns texts or ids, the job reports their digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    crc32,
    element_at,
    format_string,
    length,
    lit,
    size,
    sort_array,
)

from instep.functions.columns import col, typed_null
from instep.llm.extraction import (
    extract_main_text,
    fit_extractor,
    generated_examples,
    marked_up_examples,
)
from instep.llm.mixing import Mixture, mix_sources, assign_cyclic_weights
from instep.llm.pieces import count_pieces, encode_documents, read_model
from instep.llm.pii import replace_personal_data
from instep.llm.quality import evaluate_quality
from instep.llm.sharding import assign_shards
from instep.llm.simhash import near_duplicate_groups
from instep.llm.substrings import remove_repeated_substrings
from instep.llm.text import sha256, to_utf8
from instep.llm.token_counts import length_histogram
from instep.session import repartition_if_small

SHARDS = 16
SOURCE_WEIGHTS = [5.0, 2.0, 1.0]

# Spark redacts settings with "secret" in their name from its logs. The default key is public and for testing only.
SURROGATE_KEY_SETTING = "spark.instep.surrogateSecret"
TRIAL_SURROGATE_KEY = "trial key"


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, across 16 shards with equal row counts and the same source mix."""
    digests = {
        "size": length(to_utf8("text")).cast("long") + 1,
        "text_crc32": crc32(to_utf8("text")),
    }
    docs = (
        read_table(spark, data_dir, "documents")
        .withColumns(digests)
        .select("doc_id", "source", *digests)
    )
    sharded = assign_shards(docs, SHARDS).withColumns(
        {"law": lit("rows"), "grown_shard": typed_null("int")}
    )
    return sharded.select(
        "doc_id", *digests, "law", "shard", "slot", "grown_shard", "source"
    )


def token_length_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each token length, return the document count, quantile and tokens retained at that context length."""
    return length_histogram(
        read_table(spark, data_dir, "documents"), count_pieces("text", read_model())
    )


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's SentencePiece ids and decoded text, with its token and spanned byte counts."""
    encoded = encode_documents(
        read_table(spark, data_dir, "documents"), read_model(), round_trip=True
    )
    ids = col("encoding", "ids")
    offsets = col("encoding", "offsets")
    return encoded.select(
        "doc_id",
        size(ids).cast("long").alias("n_tokens"),
        sha256(array_join(ids.cast("array<string>"), ",")).alias("ids_sha256"),
        sha256(col("encoding", "decoded")).alias("decoded_sha256"),
        (element_at(offsets, -1) - offsets[0]).cast("long").alias("spanned_bytes"),
    )


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove substrings of 200 bytes or more that are duplicated in the corpus, and report per-document results."""
    return remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), length=200
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha256("kept").alias("kept_sha256"),
    )


def pseudonymise_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogates, and report the number and kinds of replacements per document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return replace_personal_data(
        docs, get_surrogate_key(spark), report="replaced"
    ).select(
        "doc_id",
        "text",
        size("replaced").cast("long").alias("n_replaced"),
        array_join(sort_array(array_distinct("replaced.kind")), ",").alias("kinds"),
    )


def find_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over three-word shingles and its near-duplicate group at Hamming radius 3."""
    groups = near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, radius=3
    )
    return groups.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that :func:`standard_mixture` samples from each document."""
    return standard_mixture(read_table(spark, data_dir, "documents")).usage()


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using a model trained on a sample of the pages and on synthetic layouts."""
    pages = read_table(spark, data_dir, "pages")
    model = fit_extractor(marked_up_examples(pages).union(generated_examples(spark)))
    extracted = extract_main_text(pages, model)
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def judge_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality metrics and a verdict per document. Documents have no URL, so ``source`` is used as the host."""
    return evaluate_quality(read_table(spark, data_dir, "documents"), host="source")


def standard_mixture(docs: DataFrame) -> Mixture:
    """Plan a mixture 1.5 times the corpus size, with source weights cycling through 5, 2, 1 and at most two epochs."""
    return mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), budget=1.5, max_epochs=2
    )


def get_surrogate_key(spark: SparkSession) -> str:
    return spark.conf.get(SURROGATE_KEY_SETTING, TRIAL_SURROGATE_KEY)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return repartition_if_small(
        spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    )
