"""Tests for parsing raw text fields. All malformed values here are synthetic."""

import random
import re
from datetime import UTC, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from hashlib import md5

import pytest

from stockwarden.functions import fields
from stockwarden.functions.keys import version_surrogate_key
from stockwarden.session import settings
from tests.support import sorted_tuples

CASES = {
    "TEXT": {
        " a  b\t": "A  B",
        "\u3000straße\u00a0": "STRASSE",
        "n/a": "N/A",
        "": "",
        "null": "NULL",
        "A\n": "A",
        "\u200bA": "\u200bA",
        "\x1fA": "\x1fA",
    },
    "IDENTIFIER": {
        " n/a\u0085": None,
        "N/A": None,
        " ": "",
        "sku-1": "SKU-1",
        "UNKNOWN": "UNKNOWN",
    },
    "NOTE": {" ": None, "n/a": "N/A", "too\nlate ": "TOO\nLATE"},
    "DOCUMENT_NUMBER": {" tr-1 ": "tr-1", "n/A": None, "\t": None, "TR-1": "TR-1"},
    "BATCH": {
        "BATCH_1_RAW_X": "BATCH_1",
        " b_2 ": " b_2 ",
        "MANUAL": None,
        "__": "_",
        "": None,
    },
    "BOOLEAN": {"True": True, " FALSE\t": False, "Y": None, "1": None, "t": None},
    "INTEGER": {
        "+12": 12,
        "\u00a0-007 ": -7,
        "12.0": None,
        "12 pcs": None,
        "١٢": None,
        "1e3": None,
        "12\x01": None,
        "-9223372036854775808": -(2**63),
        "9223372036854775808": None,
        "12\n": 12,
    },
    "DECIMAL": {
        ".5": Decimal("0.5"),
        "5.": 5,
        " +1E3": 1000,
        "0.0000000005": Decimal("1e-9"),
        "12,50": None,
        "-5e-10": Decimal("-1e-9"),
        "1e29": None,
        "9" * 30: None,
        "NaN": None,
        ".": None,
        "1.5d": None,
        "0.0e400": 0,
        "7e-999999999": 0,
        "7e999999999": None,
    },
    "MONEY": {
        "50,00": 50,
        "$50.00": 50,
        "1 499,00": 1499,
        "1,499.00": None,
        "1.499,00": None,
        "-": None,
        " -3.5 SEK ": Decimal("-3.5"),
        "N/A": None,
        "1e3": 13,
        "5-": None,
    },
    "GROUPED_MONEY": {
        "1,499.00": 1499,
        "1.499,00": 1499,
        " 1,499.00 SEK ": 1499,
        "50,00": 50,
        "7": 7,
        ",": None,
        "1,499": Decimal("1.499"),
        "1,234,567": 1234567,
        "1.2,3.4": 1234,
        "-1.234.567,0": -1234567,
    },
    "TIME": {
        "05-06-2024": datetime(2024, 6, 5),
        "07/14/2024": datetime(2024, 7, 14),
        "7/14/2024": None,
        "2024": None,
        "45658.5": datetime(2025, 1, 1, 12),
        " 1735669800 ": datetime(2024, 12, 31, 18, 30),
        "2025-01-14t10:00:00+05:30": datetime(2025, 1, 14, 4, 30),
        "2024-02-30 00:00:00": None,
        "0000-01-01": None,
        "9999-12-31T23:00:00-05:00": None,
        "2024-07-14 10:00": None,
        "2024-07-14Z": None,
    },
    "MONTH_FIRST_TIME": {
        "05-06-2024": datetime(2024, 5, 6),
        "18/11/2024": datetime(2024, 11, 18),
        "7/4/2024 12:4:5 am": datetime(2024, 7, 4, 0, 4, 5),
        "07/04/2024 00:04:05 AM": None,
        "2000000001": None,
        "14/07/2024 03:04:05 PM": None,
    },
    "LOCAL_TIME": {
        "2024-7-4T1:2:3.5 ": datetime(2024, 7, 4, 1, 2, 3, 500_000),
        "2024-07-04T01:02:03Z": None,
        "04/07/2024": None,
        "2024-07-04": datetime(2024, 7, 4),
    },
    "UNIX_TIME": {
        "0": datetime(1970, 1, 1),
        "1720000000000": None,
        "-62135596801": None,
        "9" * 18: None,
    },
}


def read(spark, field_type, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return dict(sorted_tuples(df.withColumn("value", field_type.read("text"))))


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", CASES)
def test_parses_known_values(spark, kind, ansi):
    expected = {**CASES[kind], None: None}
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert read(spark, getattr(fields, kind), expected) == expected


def reference_parse_time(text, month_first):
    text = text.strip().upper()
    time_regex = r"\d\d?:\d\d?:\d\d?"
    formats = [
        (
            rf"\d{{4}}-\d\d?-\d\d?([ T]{time_regex}(\.\d{{1,6}})?(Z|[+-]\d\d:\d\d)?)?",
            f"%Y-%m-%d{suffix}",
        )
        for suffix in [
            "",
            *(
                f"{sep}%H:%M:%S{frac}{tz}"
                for sep in " T"
                for frac in ("", ".%f")
                for tz in ("", "%z")
            ),
        ]
    ]
    date_regex = r"\d\d?.\d\d?.\d{4}"
    padded_date_regex = r"\d\d.\d\d.\d{4}"
    if month_first:
        formats += [
            (date_regex, fmt)
            for fmt in ("%m/%d/%Y", "%d/%m/%Y", "%m-%d-%Y", "%d-%m-%Y")
        ]
        formats.append((f"{date_regex} {time_regex} [AP]M", "%m/%d/%Y %I:%M:%S %p"))
    else:
        formats += [
            (date_regex, "%d-%m-%Y"),
            (date_regex, "%d/%m/%Y"),
            (padded_date_regex, "%m-%d-%Y"),
            (padded_date_regex, "%m/%d/%Y"),
        ]
    for regex, fmt in formats:
        try:
            if re.fullmatch(regex, text):
                parsed = datetime.strptime(text, fmt)
                return (
                    parsed.astimezone(UTC).replace(tzinfo=None)
                    if parsed.tzinfo
                    else parsed
                )
        except (ValueError, OverflowError):
            continue
    if text.isdigit() and (
        10**9 <= int(text) <= 2 * 10**9 if month_first else len(text) == 10
    ):
        return datetime(1970, 1, 1) + timedelta(seconds=int(text))
    if re.fullmatch(r"\d+\.?\d*", text) and 30_000 <= Decimal(text) <= 60_000:
        return datetime(1899, 12, 30) + timedelta(
            seconds=int((Decimal(text) * 86_400).quantize(1, ROUND_HALF_UP))
        )
    return None


def random_time_text(rng):
    def random_field(max_value):
        return f"{rng.randint(0, max_value):0{rng.choice([1, 2, 2])}d}"

    year = rng.choice(
        ["2024", "2024", "2023", "0001", "1582", "9999", "0000", "24", "20245"]
    )
    time_text = f"{random_field(24)}:{random_field(60)}:{random_field(60)}"
    suffix = rng.choice(["", "", ".5", ".123456", ".1234567", "."]) + rng.choice(
        ["", "", "z", "+05:30", "-11:00", "+05"]
    )
    text = rng.choice(
        [
            f"{year}-{random_field(13)}-{random_field(32)}",
            f"{year}-{random_field(13)}-{random_field(32)}{rng.choice(' Tt_')}{time_text}{suffix}",
            f"{random_field(32)}{rng.choice('-/')}{random_field(20)}{rng.choice('-/')}{year}",
            f"{random_field(13)}/{random_field(32)}/{year} {time_text} {rng.choice(['AM', 'pm', ''])}",
            str(rng.randrange(10 ** rng.choice([5, 9, 10, 10, 13]))),
            f"{rng.uniform(25_000, 65_000):.{rng.randrange(12)}f}",
        ]
    )
    return rng.choice(["", "", " ", "\u00a0"]) + text + rng.choice(["", "", "\t", "\n"])


@pytest.mark.parametrize(
    ("kind", "month_first"), [(fields.TIME, False), (fields.MONTH_FIRST_TIME, True)]
)
def test_random_timestamps_match_python_reference_parser(spark, kind, month_first):
    rng = random.Random(1)
    texts = {random_time_text(rng) for _ in range(8000)}
    assert read(spark, kind, texts) == {
        text: reference_parse_time(text, month_first) for text in texts
    }


@pytest.mark.parametrize(
    ("fraction", "written"), [("", ""), (".5", ".500"), (".00025", ".000250")]
)
@pytest.mark.parametrize("year", ["2024", "1969"])
def test_version_surrogate_key_formats_fractional_seconds(
    spark, year, fraction, written
):
    df = spark.sql(
        f"SELECT 'SKU-É' AS sku, TIMESTAMP '{year}-07-01 00:00:00{fraction}' AS start"
    )
    expected = md5(f"SKU-É|{year}-07-01 00:00:00{written}+00".encode()).hexdigest()
    assert df.select(version_surrogate_key("sku", "start")).first()[0] == expected
