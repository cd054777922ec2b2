import pytest
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from instep.llm.fingerprints import (
    downsample_sketch,
    compare_sketches,
    estimate_containment,
    fingerprint_documents,
    from_hex,
    merge_sketches,
    sketch,
    to_hex,
)
from tests.helpers import assert_rows_equal, explain_plan
from tests.llm.corpora import EDGE_CASE_ROWS, documents_from_texts, random_text, words


def expected_sketch(text, scale=8):
    tokens = words((text or "").lower())
    shingles = [
        " ".join(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
    ]
    hashes = {xxh64_intdigest(shingle.encode(), 42) >> 1 for shingle in shingles}
    return sorted(value for value in hashes if value < 2**63 // scale)


def compare_text_sketches(spark, left, right):
    return (
        spark.range(1)
        .select(compare_sketches(sketch(lit(left)), sketch(lit(right))))
        .first()[0]
    )


def test_sketches_edge_case_rows_without_python_udfs_or_shuffle(odd_docs, no_docs):
    sketched_df = fingerprint_documents(odd_docs)
    assert [row.sketch for row in sketched_df.collect()] == [
        expected_sketch(text) for _, text, _ in EDGE_CASE_ROWS
    ]
    assert not any(
        node in explain_plan(sketched_df) for node in ("Python", "Arrow", "Exchange")
    )
    assert fingerprint_documents(no_docs).isEmpty()


def test_detects_containment_of_short_text_in_long_text(spark):
    short_text = random_text(1, 1000)
    long_text = random_text(2, 30_000)
    full_overlap = compare_text_sketches(spark, short_text, f"{long_text} {short_text}")
    assert full_overlap.containment == 1 and full_overlap.resemblance < 0.05
    half_overlap = compare_text_sketches(
        spark, f"{short_text} {random_text(3, 1000)}", f"{short_text} {long_text}"
    )
    assert half_overlap.containment == pytest.approx(0.5, abs=0.1)
    assert compare_text_sketches(spark, short_text, long_text) == (0, 0, 0)


def test_empty_sketches_only_match_each_other(spark):
    assert compare_text_sketches(spark, "", " ") == (1, 1, 0)
    assert (
        compare_text_sketches(spark, "", random_text(1, 99))
        == compare_text_sketches(spark, random_text(1, 99), "")
        == (0, 0, 0)
    )


def test_sketch_merge_downsample_and_hex_round_trip(spark):
    texts = random_text(1, 400), random_text(1, 500), random_text(2, 300)
    first, *rest = (sketch(lit(text)) for text in texts)
    exprs = (
        merge_sketches(first, *rest),
        downsample_sketch(first, 1 / 32),
        from_hex(to_hex(first)),
    )
    merged, downsampled, restored = spark.range(1).select(*exprs).first()
    assert merged == sorted(
        {value for text in texts for value in expected_sketch(text)}
    )
    assert (downsampled, restored) == (
        expected_sketch(texts[0], 32),
        expected_sketch(texts[0]),
    )


def test_estimates_containment_against_reference_corpus(spark, odd_docs, slicing):
    texts = [random_text(6, 40), random_text(10, 45_000), random_text(10, 100), None]
    merged = {value for text in texts for value in expected_sketch(text)}
    sketches = [
        (doc_id, set(expected_sketch(text))) for doc_id, text, _ in set(EDGE_CASE_ROWS)
    ]
    expected = [
        (doc_id, len(hashes & merged), len(hashes & merged) / max(len(hashes), 1))
        for doc_id, hashes in sketches
    ]
    assert_rows_equal(
        estimate_containment(
            *map(fingerprint_documents, [odd_docs, documents_from_texts(spark, texts)])
        ),
        expected,
    )
