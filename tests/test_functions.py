"""Column functions: strict numbers, matching keys, dates and quality rules."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from plans import plan_text
from pyspark.sql import functions as F

from shelfmart.functions import (
    ascii_key,
    brand_key,
    calendar_parts,
    category_key,
    country_key,
    epoch_to_date,
    first_tag,
    salt_sodium_inconsistent,
    salt_sodium_ratio,
    sugars_out_of_bounds,
    to_double,
    to_long,
)
from shelfmart.functions.text import FOLD_FROM, FOLD_TO

KEY_VECTORS = [
    ("  Crème   Brûlée ", "creme brulee"),
    ("Ben & Jerry's", "ben jerrys"),
    ("A\tB", "a b"),
    ("A B", "ab"),
    ("Straße", "strasse"),
    ("İÇİM", "icim"),
    ("Škoda", "koda"),
    ("Łódź", "lod"),
    ("Smørrebrød", "smorrebrod"),
    ("Coca-Cola,Fanta", "coca-colafanta"),
    ("7 Up!", "7 up"),
    ("日本", ""),
    ("Œuf", "oeuf"),
    ("Ærø", "aero"),
    ("Plain-text: 2_x", "plain-text: 2_x"),
    ("ends in a line\n", "ends in a line"),
    ("two  spaces", "two spaces"),
]


def _values(spark, rows, expr, schema="x string"):
    df = spark.createDataFrame([(r,) for r in rows], schema)
    return [r[0] for r in df.select(expr).collect()]


def test_folding_table_is_one_to_one():
    assert len(FOLD_FROM) == len(FOLD_TO) == 32


def test_ascii_key_vectors(spark):
    got = _values(spark, [v for v, _ in KEY_VECTORS], ascii_key("x"))
    assert got == [k for _, k in KEY_VECTORS]


def test_ascii_key_is_idempotent(spark):
    once = _values(spark, [v for v, _ in KEY_VECTORS], ascii_key("x"))
    twice = _values(spark, once, ascii_key("x"))
    assert once == twice


def test_brand_key_cuts_before_and_after_keying(spark):
    long_brand = "Ab" * 200
    got = _values(spark, [long_brand, None, "A,B"], brand_key("x"))
    assert got[0] == ("ab" * 200)[:255]
    assert got[1] is None
    assert got[2] == "ab"


def test_tag_keys_use_first_element_only(spark):
    rows = ["en:france,en:spain", " EN: France", ",en:tea", "en:", "fr:Pâtes Fraîches", None]
    assert _values(spark, rows, first_tag("x")) == ["en:france", " EN: France", "", "en:", "fr:Pâtes Fraîches", None]
    assert _values(spark, rows, country_key("x")) == ["en:france", "en:france", "", "en:", "fr:patesfraiches", None]
    assert _values(spark, ["x" * 300], category_key("x"))[0] == "x" * 255
    assert _values(spark, ["en:" + "y" * 100], country_key("x"))[0] == ("en:" + "y" * 100)[:64]


@pytest.mark.parametrize(
    "text,value",
    [
        ("1609459200", 1609459200),
        (" 12 ", 12),
        ("+5", 5),
        ("-7", -7),
        ("1600000000000", 1600000000000),
        ("1609459200.0", None),
        ("1e3", None),
        ("n/a", None),
        ("null", None),
        ("", None),
        (None, None),
        ("99999999999999999999", None),
    ],
)
def test_to_long(spark, text, value):
    assert _values(spark, [text], to_long("x")) == [value]


@pytest.mark.parametrize(
    "text,value",
    [
        ("2.5", 2.5),
        (" 2.5 ", 2.5),
        (".5", 0.5),
        ("1e3", 1000.0),
        ("-3E-1", -0.3),
        ("7", 7.0),
        ("1,5", None),
        ("< 0.5", None),
        ("traces", None),
        ("n/a", None),
        ("1d", None),
        ("", None),
        (None, None),
    ],
)
def test_to_double(spark, text, value):
    assert _values(spark, [text], to_double("x")) == [value]


def test_to_double_nan(spark):
    assert math.isnan(_values(spark, ["NaN"], to_double("x"))[0])


def test_epoch_to_date_and_calendar(spark):
    rows = [1609459200, 1609459199, -1, 0, 253402300799, 253402300800, -30610224000, -30610224001, None]
    got = _values(spark, rows, epoch_to_date("x"), "x long")
    assert got == [
        dt.date(2021, 1, 1),
        dt.date(2020, 12, 31),
        dt.date(1969, 12, 31),
        dt.date(1970, 1, 1),
        dt.date(9999, 12, 31),
        None,
        dt.date(1000, 1, 1),
        None,
        None,
    ]
    df = spark.createDataFrame([(dt.date(2021, 1, 1),)], "d date")
    parts = df.select(*[c.alias(n) for n, c in calendar_parts("d").items()]).first().asDict()
    assert parts == {"year": 2021, "month": 1, "day": 1, "week": 53}


def test_rules(spark):
    df = spark.createDataFrame(
        [
            (0.6, 0.3, 0.0),
            (2.0, 1.0, 100.0),
            (3.0, 0.0, float("nan")),
            (None, 0.5, -0.1),
            (1.0, float("nan"), None),
            (0.0, 0.4, 100.1),
        ],
        "salt double, sodium double, sugars double",
    )
    out = df.select(
        salt_sodium_inconsistent("salt", "sodium").alias("ratio"),
        salt_sodium_ratio("salt", "sodium").alias("r"),
        sugars_out_of_bounds("sugars").alias("sugars"),
    ).collect()
    assert [r.ratio for r in out] == [True, False, False, False, True, True]
    assert out[0].r == 0.6 / (0.3 * 2.5)
    assert out[2].r is None and out[3].r is None
    assert [r.sugars for r in out] == [False, False, True, True, False, True]


def test_no_python_udf_in_keys(spark):
    df = spark.createDataFrame([("Crème",)], "x string").select(ascii_key("x"), to_double(F.col("x")))
    plan = plan_text(df)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
