import re
from collections import Counter
from hashlib import sha256
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat

from instep.llm import jobs
from instep.llm.substrings import remove_repeated_substrings
from instep.llm.substrings.anchors import extract_segments
from instep.llm.substrings.suffix_sort import HASH_BASE, PrefixHashes, SuffixSorter
from tests.helpers import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text, read_stored_rows


def brute_force_deduplicate(rows, min_length):
    """Yield each row's ID, size, removed spans and remaining bytes by counting every sliding window."""
    texts = [(text or "").encode() for _, text, _ in rows]
    counts = Counter(
        hash(text[i : i + min_length])
        for text in texts
        for i in range(len(text) - min_length + 1)
    )
    for (doc_id, *_), text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - min_length + 1):
            if counts[hash(text[i : i + min_length])] > 1:
                duplicate_mask[i : i + min_length] = b"\1" * min_length
        spans = tuple(run.span() for run in re.finditer(b"\1+", duplicate_mask))
        yield doc_id, len(text), spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def assert_matches_brute_force(docs, rows, min_length, **options):
    actual = remove_repeated_substrings(docs, min_length, **options).collect()
    assert Counter(
        (*row[:2], tuple(row.removed), row.kept) for row in actual
    ) == Counter(brute_force_deduplicate(rows, min_length))


@settings(deadline=None)
@given(st.text("ab", min_size=12, max_size=200), st.integers(1, 12), st.integers(1, 4))
def test_hash_based_sort_builds_suffix_array_per_group(text, limit, num_groups):
    data = np.frombuffer(text.encode(), np.uint8)
    starts = np.arange(len(text) - limit + 1)
    common_extension = PrefixHashes(data).common_extension
    order = SuffixSorter(data, limit).sort(
        starts % num_groups, starts, np.full_like(starts, limit), common_extension
    )
    assert order.tolist() == sorted(
        starts, key=lambda i: (i % num_groups, text[i : i + limit])
    )


@pytest.mark.parametrize(
    "base", [HASH_BASE, 1], ids=["good hash", "all anagrams collide"]
)
@settings(deadline=None)
@given(st.text("abc", min_size=6, max_size=200), st.integers(1, 6))
def test_hash_collisions_do_not_affect_matches(base, text, limit):
    starts = np.arange(len(text) - limit + 1)
    sorter = SuffixSorter(np.frombuffer(text.encode(), np.uint8), limit, base)
    first_occurrences = sorter.first_equal(
        np.zeros_like(starts), starts, np.full_like(starts, limit)
    )
    assert first_occurrences.tolist() == [
        text.index(text[i : i + limit]) for i in starts
    ]


def test_remove_repeated_substrings_handles_edge_cases(odd_docs, no_docs):
    assert_matches_brute_force(odd_docs, EDGE_CASE_ROWS, 200)
    assert remove_repeated_substrings(no_docs).isEmpty()


def test_matches_require_min_length_within_one_document(spark):
    passage = random_text(0, 200).encode("ascii", "ignore").decode()
    texts = [
        f"<{passage[:200]}>{passage[300:499]}!",
        f"[{passage[:200]}]{passage[300:499]}?",
        passage[600:700],
        passage[700:800],
        passage[600:800],
        "x" * 200,
        "y" * 201,
        f"é{passage[800:1000]}é",
        f"ũ{passage[800:1000]}ß",
    ]
    rows = [(doc_id, text, "a") for doc_id, text in enumerate(texts)] + [
        (99, random_text(1, 90), "a")
    ] * 2
    assert_matches_brute_force(documents(spark, rows), rows, 200)


@pytest.mark.parametrize("length", [1, 24])
def test_oversized_buckets_are_split_without_losing_matches(spark, slicing, length):
    rng = Random(length)

    def random_padding(size):
        return "".join(rng.choices("ab", k=size))

    rows = [
        (
            n,
            f"{random_padding(n % 30)}a common line{random_padding(20)}{'abc' * (n % 17)}{chr(64 + n)}",
            "a",
        )
        for n in range(150)
    ]
    assert_matches_brute_force(documents(spark, rows), rows, length, bucket_size=16)


def test_periodic_text_yields_few_segments(spark):
    text = repeat(lit("ab"), 500_000).cast("binary")
    assert spark.range(1).select(F.size(extract_segments(text, 200))).first()[0] < 100


def test_repeated_passages_job_matches_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    expected = [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, spans, remaining in brute_force_deduplicate(
            read_stored_rows(data_dir), 200
        )
    ]
    assert_rows_equal(jobs.remove_repeated_passages(spark, data_dir), expected)
