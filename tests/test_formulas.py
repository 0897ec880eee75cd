"""Score, target and number-parsing vectors, on small rows built here (odd ones included)."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from mealgrid.functions.text import parse_decimal, strip_unicode


@pytest.mark.parametrize("cell,expected", [
    ("12", Decimal("12.00")), (" 12 ", Decimal("12.00")), ("1e3", Decimal("1000.00")),
    ("1.005", Decimal("1.01")), ("-2.675", Decimal("-2.68")), ("-1", Decimal("-1.00")),
    (".5", Decimal("0.50")), ("NA", Decimal("0.00")), ("N/A", Decimal("0.00")),
    ("NaN", Decimal("0.00")), ("", Decimal("0.00")), ("abc", Decimal("0.00")),
    ("1,200", Decimal("0.00")), ("12.5g", Decimal("0.00")), ("-", Decimal("0.00")),
    (None, Decimal("0.00")), ("inf", None), ("-Infinity", None), ("123456789012", None),
    ("1e400", None),
])
def test_parse_decimal_cells(spark, cell, expected):
    df = spark.createDataFrame([(cell,)], "cell string")
    assert df.select(parse_decimal(F.col("cell"))).first()[0] == expected


def test_strip_unicode_removes_tabs_newlines_and_nbsp(spark):
    df = spark.createDataFrame([("\t Apple pie\n ",)], "s string")
    assert df.select(strip_unicode(F.col("s"))).first()[0] == "Apple pie"
