"""Helpers for building small change files in tests."""

import gzip

import zstandard

from instep import ChangeFiles
from instep.session import create_local_df
from instep.sources.files import BLOB_SCHEMA, LISTING_SCHEMA

# Dummy encryption key, for tests only.
AES_KEY = bytes(range(32))

COMPRESSORS = {"off": bytes, "gzip": gzip.compress, "zstd": zstandard.compress}


def encrypt(spark, content, key=AES_KEY):
    return (
        create_local_df(spark, "c binary, k binary", [(content, key)])
        .selectExpr("aes_encrypt(c, k, 'CBC')")
        .first()[0]
    )


def entry(
    content,
    kind="replace",
    codec="off",
    cipher="none",
    key=None,
    batch=1,
    target="pairs",
    name="misleading.csv.gz",
):
    return (batch, target, kind, name, codec, cipher, key, "NULL", "unm"), content


def files(spark, *entries):
    listing = [
        (file_id, *metadata)
        for file_id, (metadata, _) in enumerate(entries)
        if metadata
    ]
    blobs = [
        (file_id, content)
        for file_id, (_, content) in enumerate(entries)
        if content is not None
    ]
    return ChangeFiles(
        create_local_df(spark, LISTING_SCHEMA, listing),
        create_local_df(spark, BLOB_SCHEMA, blobs),
    )
