import base64
import random
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from instep import InvalidRequest
from instep.column_types import ColumnType
from instep.functions.cells import parse_literal, convert_type, parse_cell
from instep.functions.times import (
    MIN_HISTORY_TIME,
    OPEN_END,
    from_epoch,
    micros_between,
    time_literal,
    format_timestamp,
)
from instep.session import evaluate, create_local_df
from instep.warehouse.catalog import sql_string
from tests.datasets import parse_value

ALL_BYTES = bytes(range(256))
HIGH_PRECISION_DECIMAL = (
    "12345678901234567890123456789012345.123456789012345678901234567891"
)

PARSE_CASES_BY_TYPE = {
    "BOOLEAN": {
        "TRUE": True,
        "fAlse": False,
        "0": False,
        "-128": True,
        "32768": None,
        "yes": None,
        "t": None,
        "": None,
    },
    "SHORT": {"-32768": -32768, "+32767": 32767, "32768": None},
    "INT": {
        "007": 7,
        "-2147483648": -(2**31),
        " 12": None,
        "12\n": None,
        "1.0": None,
        "١٢": None,
        "": None,
    },
    "LONG": {
        "9223372036854775807": 2**63 - 1,
        "9223372036854775808": None,
        "0" * 50 + "1": 1,
    },
    "DECIMAL(4,2)": {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "99.995": None,
        ".5": None,
        "1e1": None,
    },
    "DECIMAL(65,30)": {HIGH_PRECISION_DECIMAL: HIGH_PRECISION_DECIMAL, "wide": None},
    "FLOAT": {"0.5": 0.5, "1e39": None, "NaN": None, "1f": None},
    "DOUBLE": {
        "-1000.01": -1000.01,
        "2E+3": 2000.0,
        "1e-400": 0.0,
        "1e400": None,
        "Infinity": None,
    },
    "NAIVE_DATE": {
        "1000-01-01": date(1000, 1, 1),
        "1582-10-10": date(1582, 10, 10),
        "2023-02-29": None,
        "2024": None,
    },
    "UTC_DATETIME": {
        "1000-01-01T00:00:00.000Z": MIN_HISTORY_TIME,
        "9999-12-31 23:59:59.999999999": OPEN_END,
        "2024-03-10T02:30:00": datetime(2024, 3, 10, 2, 30),
        "2024-01-01T24:00:00": None,
        "2024-01-01T23:59:60": None,
        "2024-01-01T00:00:00+02:00": None,
        "2024-01-01": None,
    },
    "BINARY": {
        base64.b64encode(ALL_BYTES * 999).decode(): ALL_BYTES * 999,
        "": b"",
        "YQ": None,
        "Y===": None,
        "Y Q=": None,
    },
    "JSON": {"{not json": "{not json", "": ""},
}


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def ansi_or_not(request, configure):
    configure("spark.sql.ansi.enabled", request.param)


def parse_cell_texts(spark, texts, declaration):
    cells_df = create_local_df(
        spark, "cell string", [(text,) for text in texts]
    ).repartition(1)
    return dict(
        cells_df.select(
            "cell", parse_cell(col("cell"), ColumnType.of(declaration))
        ).collect()
    )


@pytest.mark.parametrize("declaration", PARSE_CASES_BY_TYPE)
def test_parse_cell_enforces_strict_formats(spark, ansi_or_not, declaration):
    assert (
        parse_cell_texts(spark, PARSE_CASES_BY_TYPE[declaration], declaration)
        == PARSE_CASES_BY_TYPE[declaration]
    )


@pytest.mark.parametrize(
    "declaration", [name for name in PARSE_CASES_BY_TYPE if name != "DECIMAL(65,30)"]
)
def test_parse_cell_matches_python_parser_on_fuzzed_input(spark, declaration):
    # These inputs are synthetic, generated by randomly mutating the parse cases.
    rng, expected = random.Random(0), {}
    for _ in range(3000):
        chars = list(
            rng.choice(
                [text for text in PARSE_CASES_BY_TYPE[declaration] if len(text) < 99]
            )
        )
        for _ in range(rng.randint(1, 2)):
            pos = rng.randint(0, len(chars))
            chars[pos : pos + rng.randint(0, 1)] = rng.choices(
                "0123456789" * 3 + "+-.:= eEZT\n", k=rng.randint(0, 1)
            )
        text = "".join(chars)
        try:
            expected[text] = parse_value(text, ColumnType.of(declaration))
        except ValueError:
            expected[text] = None
    assert parse_cell_texts(spark, expected, declaration) == expected


@pytest.mark.parametrize(
    ("source", "target", "value", "expected"),
    [
        ("INT", "STRING", -5, "-5"),
        ("STRING", "INT", " 5", None),
        ("LONG", "SHORT", 40000, None),
        ("DECIMAL(38,30)", "DECIMAL(10,5)", Decimal("5.123"), Decimal("5.12300")),
        ("DECIMAL(38,30)", "STRING", Decimal("1e-30"), "0." + "0" * 29 + "1"),
        (
            "DECIMAL(65,30)",
            "DECIMAL(38,2)",
            HIGH_PRECISION_DECIMAL,
            Decimal(HIGH_PRECISION_DECIMAL[:38]),
        ),
        ("DOUBLE", "FLOAT", 1e300, None),
        ("NAIVE_DATE", "NAIVE_DATETIME", date(1000, 1, 1), MIN_HISTORY_TIME),
        (
            "NAIVE_DATETIME",
            "STRING",
            datetime(2024, 3, 10, 2, 30),
            "2024-03-10 02:30:00.000000",
        ),
        ("STRING", "BINARY", "é", "é".encode()),
        ("BINARY", "STRING", b"\xff", None),
    ],
)
def test_type_conversions(spark, ansi_or_not, source, target, value, expected):
    source = ColumnType.of(source)
    target = ColumnType.of(target)
    df = create_local_df(spark, f"v {source.spark}", [(value,)])
    assert df.select(convert_type(col("v"), source, target)).first()[0] == expected


def test_parse_literal_validates_eagerly(spark):
    assert (
        evaluate(spark, parse_literal(spark, "NULL", ColumnType.of("STRING"))) is None
    )
    with pytest.raises(InvalidRequest):
        parse_literal(spark, "many", ColumnType.of("INT"))


def test_sql_string_preserves_special_characters(spark):
    text = "it's \\' ${spark.app.name} %_\\% \"\n\t"
    assert spark.sql(f"SELECT {sql_string(text)}").first()[0] == text


def test_timestamps_ignore_session_time_zone(spark):
    dst_gap_time = time_literal(
        datetime(2024, 3, 10, 4, 30, 0, 250000, timezone(timedelta(hours=2)))
    )
    duration_micros = micros_between(
        time_literal(MIN_HISTORY_TIME), time_literal(OPEN_END)
    )
    assert (
        evaluate(spark, format_timestamp(dst_gap_time)) == "2024-03-10 02:30:00.250000"
    )
    assert evaluate(spark, duration_micros) == (
        OPEN_END - MIN_HISTORY_TIME
    ) // timedelta(microseconds=1)


def test_from_epoch_rounds_up_to_next_microsecond():
    assert from_epoch(2147483647, 123457001) == datetime(2038, 1, 19, 3, 14, 7, 123458)
