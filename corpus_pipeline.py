"""Corpus pipeline from raw documents to token ids: filter, deduplicate, pseudonymise, mix and encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but the last
preserve the input columns. Every stage handles nulls, duplicate rows, extra columns and empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length, size

from instep.llm.jobs import read_table, standard_mixture, get_surrogate_key
from instep.llm.pieces import encode_documents, read_model
from instep.llm.pii import replace_personal_data
from instep.llm.quality import keep_good_documents
from instep.llm.simhash import drop_near_duplicates
from instep.scratch import loop_storage, scratch_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive, or from a mostly low-quality source."""
    return keep_good_documents(docs, host="source")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each group."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with surrogates and recompute ``n_chars``. No rows are dropped."""
    return replace_personal_data(docs, get_surrogate_key(spark)).withColumn(
        "n_chars", length("text").cast("long")
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents by source weight and put them in training order. Each appears zero, one or two times."""
    return standard_mixture(docs).documents()


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into SentencePiece ``ids`` and their boundary byte ``offsets``. Null text yields no ids."""
    encoded_df = encode_documents(docs, read_model())
    return encoded_df.select(
        "doc_id",
        "source",
        size("encoding.ids").cast("long").alias("n_tokens"),
        "encoding.*",
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("simhash_near_dedup", deduplicate),
    ("pii", pseudonymise),
    ("mix_sources", mix),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each output to shared storage as Parquet.

    Only the final output is retained. The intermediate tables, two of which still contain PII, are deleted.
    """
    docs = read_table(spark, sf_dir, "documents")
    output_path = scratch_path(spark, "corpus")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with loop_storage(spark) as materialize:
        for stage in intermediate_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        final_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)
