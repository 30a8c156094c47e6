"""Tests for text parsing and rounding. Malformed values are synthetic test data."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, transform, when

from policybook.functions import labels, text
from policybook.functions.money import MONEY_TYPE
from policybook.functions.numbers import mean_to_one_decimal
from policybook.operators.frames import constant_table
from tests.support import collect_rows

INVALID_NUMERIC_STRINGS = [
    "N/A",
    " 1",
    "1 ",
    "+1",
    "1.",
    ".5",
    "1e3",
    "1,5",
    "NaN",
    "-",
    "١",
    "1\n",
]
PARSE_CASES = {
    "bigint": {
        **dict.fromkeys([*INVALID_NUMERIC_STRINGS, "1.0", str(2**63)]),
        "007": 7,
        "9007199254740993": 9007199254740993,
        str(-(2**63)): -(2**63),
    },
    "int": {
        **dict.fromkeys([*INVALID_NUMERIC_STRINGS, "2147483647.5", "9" * 50]),
        "36.0": 36,
        "6.5": 6,
        "7.50": 8,
        "-0.5": 0,
        "-2147483648.5": -(2**31),
        "6.5" + "0" * 60 + "1": 7,
        "7.4" + "9" * 60: 7,
    },
    MONEY_TYPE: {
        **dict.fromkeys([*INVALID_NUMERIC_STRINGS, "9999999999999999.995"]),
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "0.004" + "9" * 60: Decimal("0.00"),
        "0" * 60 + "12": Decimal("12.00"),
    },
    "date": {
        **dict.fromkeys(
            ["2023-02-29", "2024-1-05", "2024-01", "0000-01-01", "2024-01-05 "]
        ),
        "2024-02-29": date(2024, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "1582-10-10": date(1582, 10, 10),
    },
}


def evaluate(spark, values, expression) -> dict:
    df = constant_table(spark, [(value,) for value in values], ["value"])
    return dict(collect_rows(df.select("value", expression)))


@pytest.mark.parametrize("data_type", PARSE_CASES)
def test_parse_accepts_only_strictly_formatted_values(spark, data_type):
    expected = PARSE_CASES[data_type]
    assert evaluate(spark, expected, text.parse(col("value"), data_type)) == expected


def test_csv_records_are_split_only_if_well_formed(spark):
    expected = {
        "a, b ,c": ["a", " b ", "c"],
        ',"",': [None, None, None],
        '"x,y","say ""hi""",""""': ["x,y", 'say "hi"', '"'],
        '1,"' + 'a""' * 100_000 + '",🙂': ["1", 'a"' * 100_000, "🙂"],
        **dict.fromkeys(
            ["a,b", "a,b,c,d", 'a,"b,c', 'a,b"c,d', '"a" ,b,c', "a,b,c\n", "a,\r,c"]
        ),
    }
    line = col("value")
    fields = when(
        text.is_valid_csv_record(line, 3),
        transform(text.split_csv_record(line), text.field_text),
    )
    assert evaluate(spark, expected, fields) == expected


def test_age_bands(spark):
    ages = constant_table(
        spark, [(age,) for age in (None, 17, 29, 30, 44, 45, 59, 60)], ["age"]
    )
    bands = [band for (band,) in collect_rows(ages.select(labels.age_band()))]
    assert bands == [
        "Unknown",
        "18-29",
        "18-29",
        "30-44",
        "30-44",
        "45-59",
        "45-59",
        "60+",
    ]


def test_mean_rounds_half_away_from_zero(spark):
    sums = constant_table(
        spark, [(3, 20), (-3, 20), (499_999, 10_000_000), (5, 0)], ["sum", "n"]
    )
    means = sums.select(mean_to_one_decimal(col("sum"), col("n")))
    assert collect_rows(means) == [(0.2,), (-0.2,), (0.0,), (None,)]
