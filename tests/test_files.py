"""Tests for reading change files. All encryption keys and corrupt files are synthetic test data."""

import base64
import gzip
import json
import re
from itertools import product

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from instep import ChangeFiles
from instep.changes import format_unmodified_columns
from instep.operators import live
from instep.session import create_local_df
from instep.sources import csv_records, csv_text, folders
from instep.sources.files import (
    LISTING_SCHEMA,
    PIECE_BYTES_SETTING,
    check_files,
    file_list,
)
from tests.change_files import COMPRESSORS, AES_KEY, encrypt, entry, files
from tests.helpers import (
    PAIRS_SPEC,
    HISTORY_SPEC,
    assert_rows_equal,
    explain_plan,
    table,
)

HEADER_RULE = csv_records.HeaderRule(PAIRS_SPEC.names, {"replace": ["id"]}, ["replace"])

LONG_TEXT = "é\n" * 100_000
EDGE_CASE_CSV = f'b,id\r\n"x,""y""\r\n\nz",1\n\nback\\slash\\,2\r\n,3\n"{LONG_TEXT}",4\n pad\x00  ,5'.encode()
EDGE_CASE_CELLS = ['x,"y"\r\n\nz', "back\\slash\\", "", LONG_TEXT, " pad\x00  "]


def get_parse_status(content, codec):
    return list(csv_records.parse_file([content], codec, "replace", HEADER_RULE))[-1]


def read_csv_records(chunks, codec="off", **options):
    return [
        list(row.values())
        for arrow_table in csv_text.read_tables(chunks, codec, **options)
        for row in arrow_table.to_pylist()
    ]


def test_text_round_trips_with_every_codec_and_key_length(spark):
    entries = []
    for codec, key in product(COMPRESSORS, [None, AES_KEY[:16], AES_KEY[:24], AES_KEY]):
        compressed = COMPRESSORS[codec](EDGE_CASE_CSV)
        entries.append(
            entry(encrypt(spark, compressed, key), codec=codec, cipher="aes", key=key)
            if key
            else entry(compressed, codec=codec)
        )
    expected = [
        (file_id, n, str(n), None, cell)
        for file_id in range(12)
        for n, cell in enumerate(EDGE_CASE_CELLS, start=1)
    ]
    assert_rows_equal(files(spark, *entries).parse(PAIRS_SPEC).records, expected)


@pytest.mark.parametrize("codec", ["gzip", "zstd"])
def test_compressed_stream_truncation_is_detected_at_any_offset(codec):
    compressed = COMPRESSORS[codec](b"id\n" + b"".join(b"%d\n" % n for n in range(300)))
    statuses = {
        get_parse_status(compressed[:offset], codec).status
        for offset in range(len(compressed))
    }
    assert statuses == {"unreadable"}


@pytest.mark.parametrize("codec", ["gzip", "zstd"])
def test_reads_concatenated_compressed_streams(codec):
    compressed = COMPRESSORS[codec](b"id\n1") + COMPRESSORS[codec](b"\n2\n")
    assert read_csv_records([compressed], codec) == [["id"], ["1"], ["2"]]


@settings(max_examples=300, deadline=None)
@given(st.data(), st.integers(1, 3), st.integers(1, 40))
def test_records_round_trip_with_any_quoting_line_ending_and_block_size(
    data, num_columns, block_bytes
):
    records = data.draw(
        st.lists(
            st.lists(
                st.text('aé",\r\n\\\ufeff'), min_size=num_columns, max_size=num_columns
            ),
            max_size=6,
        )
    )

    def format_cell(cell):
        quotes_optional = re.fullmatch(r'(?!")[^,\n]*(?<!\r)', cell) and (
            cell or num_columns > 1
        )
        return (
            cell
            if quotes_optional and data.draw(st.booleans())
            else '"' + cell.replace('"', '""') + '"'
        )

    line_endings = st.sampled_from(["\n", "\r\n", "\n\r\n"])
    text = "".join(
        data.draw(line_endings) + ",".join(map(format_cell, record))
        for record in records
    ).removeprefix("\n")
    content = (text + data.draw(line_endings | st.just(""))).encode()
    assert (
        read_csv_records([content[:5], b"", content[5:]], block_bytes=block_bytes)
        == records
    )


@pytest.mark.parametrize("block_bytes", [3, 1000])
@pytest.mark.parametrize(
    "ending",
    [b'1,"a\n2,x\n', b'1,"a"b\n', b'1,"a""', b"1,\xc3", b"1,\xff\r2", b"1\n", b"1,2,3"],
)
def test_malformed_csv_is_detected_in_any_block(ending, block_bytes):
    with pytest.raises(ValueError):
        read_csv_records([b"id,b\n" + b"0,x\n" * 5 + ending], block_bytes=block_bytes)


def test_check_files_reports_first_applicable_status(spark):
    encrypted = encrypt(spark, b"id\n1\n")
    no_counts = (None, None)
    cases = [
        ((None, b"id\n1\n"), "unlisted", no_counts),
        (entry(None, target="other"), "bad_entry", no_counts),
        (entry(None, kind="earliest_start"), "bad_entry", no_counts),
        (entry(b"id\n", codec="lz4"), "bad_entry", no_counts),
        (entry(b"id\n", cipher="AES"), "bad_entry", no_counts),
        (entry(None), "missing", no_counts),
        (entry(encrypted, cipher="aes"), "unreadable", no_counts),
        (entry(encrypted, cipher="aes", key=AES_KEY[:5]), "unreadable", no_counts),
        (
            entry(encrypt(spark, EDGE_CASE_CSV), cipher="aes", key=AES_KEY[::-1]),
            "unreadable",
            no_counts,
        ),
        (entry(encrypted[:9], cipher="aes", key=AES_KEY), "unreadable", no_counts),
        (entry(encrypted[:16], cipher="aes", key=AES_KEY), "unreadable", no_counts),
        (entry(b"id\n1\n", codec="zstd"), "unreadable", no_counts),
        (entry(b"id,b\n1,\xff\n"), "unreadable", no_counts),
        (entry(b'id,b\n1,"open\n'), "unreadable", no_counts),
        (entry(b"b,b\n1\n"), "unreadable", no_counts),
        (entry(b"id\n" + b"1\n" * 9999 + b"1,2\n"), "unreadable", no_counts),
        (entry(b""), "empty", (0, 0)),
        (entry(b"\n\r\n"), "empty", (0, 0)),
        (entry(zstandard.compress(b""), codec="zstd"), "empty", (0, 0)),
        (entry(encrypt(spark, b""), cipher="aes", key=AES_KEY), "empty", (0, 0)),
        (entry(b"id,a,a\n"), "bad_header", no_counts),
        (entry(b"ID\n1\n", kind="delete"), "bad_header", no_counts),
        (entry(b"id,z\n", kind="update"), "bad_header", no_counts),
        (
            entry(b"id,valid_from\n", kind="delete", target="versions"),
            "bad_header",
            no_counts,
        ),
        (entry(b"id,valid_from,z\n", kind="update", target="versions"), "ok", (0, 0)),
        (entry(b"id,a,__status\n1,junk,junk\n", kind="delete"), "ok", (1, 0)),
        (entry(b'id\n1\n1\n""\nunm\nNULL\n', kind="update"), "ok", (5, 3)),
    ]
    status_df = check_files(
        files(spark, *(case for case, *_ in cases)),
        {"pairs": PAIRS_SPEC, "versions": HISTORY_SPEC},
    )
    assert_rows_equal(
        status_df,
        [
            (file_id, status, *counts)
            for file_id, (_, status, counts) in enumerate(cases)
        ],
    )


def test_decode_uses_per_file_headers_and_reports_errors(spark):
    source = files(
        spark,
        entry(b'b,id\n"NULL",+01\n', "update"),
        entry(b"id,a,b\n2,unm,x\n3,x,x\n", "update"),
        entry(None),
    )
    changes = source.decode(PAIRS_SPEC)
    assert_rows_equal(
        changes.good.select("id", "b", format_unmodified_columns(PAIRS_SPEC)),
        [(1, None, "a"), (2, "x", "a")],
    )
    assert_rows_equal(
        changes.rejected.select("file_id", "seq", "cause"),
        [(1, 2, "invalid_cell"), (2, None, "missing")],
    )


def test_large_files_preserve_all_rows_in_order(spark):
    upserts = b"id,a\n" + b"".join(b"%d,%d\n" % (n % 20_000, n) for n in range(40_000))
    deletes = b"id\n" + b"".join(b"%d\n" % n for n in range(10_000))
    changes = files(
        spark, entry(deletes, "delete"), entry(gzip.compress(upserts), codec="gzip")
    ).decode(PAIRS_SPEC)
    assert_rows_equal(
        live.apply_batch(table(spark, PAIRS_SPEC, []), changes.good),
        [(n, n + 20_000, None) for n in range(10_000, 20_000)],
    )


def test_reads_files_from_directory(spark, tmp_path):
    entries = {
        "a b+c%20é.csv.zst": entry(
            encrypt(spark, gzip.compress(b"id\n1\n")),
            codec="gzip",
            cipher="aes",
            key=AES_KEY,
        ),
        "plain.gz": entry(b"id\n2\n"),
        "nothing inside": entry(b""),
        "lost": entry(None),
    }
    for name, (_, content) in (entries | {"stray": entry(b"id\n3\n")}).items():
        if content is not None:
            (tmp_path / name).write_bytes(content)
    listing = [
        (file_id, *metadata[:3], name, *metadata[4:])
        for file_id, (name, (metadata, _)) in enumerate(entries.items())
    ]
    parsed = ChangeFiles(
        create_local_df(spark, LISTING_SCHEMA, listing), str(tmp_path)
    ).parse(PAIRS_SPEC)
    assert_rows_equal(parsed.records.select("file_id", "id"), [(0, "1"), (1, "2")])
    assert_rows_equal(parsed.faulty.select("file_id", "cause"), [(3, "missing")])


def test_reads_listed_paths_regardless_of_name(spark, tmp_path):
    input_dir, external_path = tmp_path / "in", tmp_path / "e [1]*?#.csv"
    (input_dir / "sub").mkdir(parents=True)
    names = ["a.csv", "_b.csv", ".c.csv", "sub/d.csv", str(external_path)]
    for file_id, name in enumerate(names, start=1):
        (input_dir / name).write_text(f"id\n{file_id}\n")
    listing = file_list(
        spark, 1, {"replace": [*names, f"file://{external_path}", "sub", "a.csv/x", ""]}
    )
    parsed = ChangeFiles(listing, f"file:{input_dir}").parse(PAIRS_SPEC)
    assert_rows_equal(
        parsed.records.select("file_id", "id"),
        [*((n, str(n)) for n in range(1, 6)), (6, "5")],
    )
    assert_rows_equal(
        parsed.faulty.select("file_id", "cause"), [(n, "missing") for n in (7, 8, 9)]
    )


def test_directory_unavailable_on_executor_raises_instead_of_reporting_missing_files(
    spark, tmp_path
):
    listing = file_list(spark, 1, {"replace": ["a.csv"]}).toArrow().to_batches()
    with pytest.raises(FileNotFoundError, match="cannot see"):
        list(
            folders.read_pieces(listing, str(tmp_path / "not mounted"), piece_bytes=16)
        )


@pytest.mark.parametrize("piece_bytes", [16, 1000])
def test_files_are_read_and_decrypted_in_chunks(
    spark, configure, tmp_path, piece_bytes
):
    configure(PIECE_BYTES_SETTING, piece_bytes)
    plaintext = b"id\n" + b"".join(b"%d\n" % n for n in range(900))
    encrypted = encrypt(spark, plaintext)
    cases = [
        (entry(plaintext), "ok"),
        (entry(encrypted, cipher="aes", key=AES_KEY), "ok"),
        (
            entry(
                encrypt(spark, zstandard.compress(plaintext)),
                codec="zstd",
                cipher="aes",
                key=AES_KEY,
            ),
            "ok",
        ),
        (entry(encrypted[:-16], cipher="aes", key=AES_KEY), "unreadable"),
        (entry(encrypted + b"x", cipher="aes", key=AES_KEY), "unreadable"),
        (entry(encrypted, cipher="aes", key=AES_KEY[::-1]), "unreadable"),
        (entry(encrypted, cipher="aes", key=AES_KEY[:5]), "unreadable"),
        (entry(encrypted, codec="lz4"), "bad_entry"),
    ] * 3
    for file_id, ((_, content), _) in enumerate(cases):
        (tmp_path / str(file_id)).write_bytes(content)
    listing = [
        (file_id, *metadata[:3], str(file_id), *metadata[4:])
        for file_id, ((metadata, _), _) in enumerate(cases)
    ]
    source = ChangeFiles(create_local_df(spark, LISTING_SCHEMA, listing), str(tmp_path))
    expected = [
        (file_id, status, 900 if status == "ok" else None)
        for file_id, (_, status) in enumerate(cases)
    ]
    assert_rows_equal(
        check_files(source, {"pairs": PAIRS_SPEC}).drop("bad_rows"), expected
    )
    assert source.pieces().where(f"length(file_bytes) > {piece_bytes} + 16").isEmpty()


def test_large_file_with_malformed_last_record_yields_no_rows(spark):
    source = files(
        spark,
        entry(b"id,b\n" + (b"1," + b"x" * 999 + b"\n") * 4000 + b"2"),
        entry(b"id\n3\n"),
    )
    changes = source.decode(PAIRS_SPEC)
    assert_rows_equal(changes.good.select("id"), [(3,)])
    assert_rows_equal(changes.rejected.select("file_id", "seq"), [(0, None)])
    assert_rows_equal(source.parse(PAIRS_SPEC).records.select("id"), [("3",)])


def test_files_outside_batch_range_are_not_opened(spark, configure, tmp_path):
    configure("spark.sql.sources.binaryFile.maxLength", 10)
    (tmp_path / "wanted").write_text("id\n1\n")
    (tmp_path / "too long to open").write_text("id\n" + "2\n" * 99)
    listing = file_list(spark, 1, {"replace": ["too long to open"]}).union(
        file_list(spark, 2, {"replace": ["wanted"]})
    )
    assert_rows_equal(
        ChangeFiles(listing, str(tmp_path))
        .between(after=1)
        .decode(PAIRS_SPEC)
        .good.select("id"),
        [(1,)],
    )


def test_encryption_keys_do_not_leak_into_plans_or_reports(spark):
    source = files(
        spark,
        entry(encrypt(spark, EDGE_CASE_CSV, AES_KEY[::-1]), cipher="aes", key=AES_KEY),
    )
    output = explain_plan(check_files(source, {"pairs": PAIRS_SPEC}), "extended") + str(
        source.decode(PAIRS_SPEC).rejected.collect()
    )
    assert "aesDecrypt" in output
    assert AES_KEY.hex() not in output.lower() and repr(AES_KEY)[2:-1] not in output
