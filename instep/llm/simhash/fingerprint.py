"""Compute SimHash fingerprints of texts (Charikar, 2002)."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import translate

from instep.llm.rows import IDENTITY_SCHEMA, identity
from instep.llm.text import shingle_hashes

_HASHES_PER_CHUNK = 1 << 15


def compute_simhashes(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return the ``identity`` and SimHash ``fingerprint`` of each row.

    The fingerprint is a long in which a bit is set if it is set in more than half of the text's shingle hashes. ASCII
    letters are lowercased before hashing. A null text, or one without words, has fingerprint zero.
    """
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    hashed = docs.select(
        identity(docs), shingle_hashes(lowercased, shingle_words).alias("hashes")
    )
    return hashed.mapInArrow(
        _fingerprint_batches, f"{IDENTITY_SCHEMA}, fingerprint long"
    )


def _fingerprint_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.set_column(1, "fingerprint", _majority_bits(batch["hashes"]))


def _majority_bits(hashes: pa.ListArray) -> pa.Array:
    hash_bytes = hashes.values.to_numpy().view(np.uint8).reshape(-1, 8)
    offsets = hashes.offsets.to_numpy()
    bit_counts = np.zeros((len(hashes), 64), np.int64)
    for row_counts, row_start, row_end in zip(
        bit_counts, offsets[:-1].tolist(), offsets[1:].tolist(), strict=True
    ):
        for start in range(row_start, row_end, _HASHES_PER_CHUNK):
            bits = np.unpackbits(
                hash_bytes[start : min(start + _HASHES_PER_CHUNK, row_end)].ravel()
            )
            row_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return pa.array(
        np.packbits(2 * bit_counts > np.diff(offsets)[:, None]).view(np.int64)
    )
