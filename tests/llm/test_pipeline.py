"""Tests for the corpus pipeline. The email address in these documents is synthetic."""

from collections import Counter

from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from instep.llm.pieces import read_model
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    with_conflicting_columns,
)

EMAIL_ADDRESS = "jo.k7@mail.example.com"
CLEAN_ROWS = [(100 + n, random_text(100 + n, 60), "aaabbc"[n % 6]) for n in range(60)]
INJECTED_ROWS = [
    (200, random_text(200, 2000), "a"),
    (201, random_text(200, 2000) + " more", "b"),
    (202, f"{random_text(202, 30)} {EMAIL_ADDRESS}", "a"),
]
ROWS = [row for row in EDGE_CASE_ROWS if row[0] != 2**62] + CLEAN_ROWS + INJECTED_ROWS


def table(spark, rows):
    return with_conflicting_columns(
        documents(spark, rows).withColumn("n_chars", length("text").cast("long"))
    )


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    docs_df, outputs = table(spark, ROWS), []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, str(tmp_path)).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        outputs.append(docs_df.collect())
    filtered, deduplicated, redacted, mixed, encoded = (
        Counter(row.doc_id for row in rows) for rows in outputs
    )

    assert Counter(row[0] for row in ROWS) - filtered == Counter(
        [1, 2, 3, 4, 5, 11, None]
    )
    assert filtered - deduplicated == Counter([6, 7, 201]) and redacted == deduplicated
    assert [row.doc_id for row in outputs[2] if row[:3] not in ROWS] == [202]
    assert all(
        EMAIL_ADDRESS not in row.text and row.n_chars == len(row.text)
        for row in outputs[2]
    )
    assert mixed <= redacted + redacted and mixed.total() > redacted.total()

    reference_tokenizer = SentencePieceProcessor(model_proto=read_model())
    assert encoded == mixed
    assert sorted(row.ids for row in outputs[4]) == sorted(
        reference_tokenizer.encode(row.text) for row in outputs[3]
    )


def test_handles_empty_input(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    encoded_df = corpus_pipeline.run(spark, str(tmp_path))
    assert encoded_df.isEmpty() and encoded_df.columns == [
        "doc_id",
        "source",
        "n_tokens",
        "ids",
        "offsets",
    ]
