"""Generated inputs: Spark column functions against plain-Python statements of the same rules."""

from __future__ import annotations

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from shelfmart.functions import ascii_key, to_double, to_long
from shelfmart.functions.text import EXPANSIONS, FOLD_FROM, FOLD_TO

LETTERS = (
    "abcxyzABCXYZ0189 :_-,.&'!/"
    + "\t\n\x0b\f\r "
    + FOLD_FROM
    + FOLD_FROM.upper()
    + "ßœŒæÆİŠŽ日本ÉÈ"
)

_FOLD = str.maketrans(FOLD_FROM, FOLD_TO)


def python_key(text: str) -> str:
    x = text.lower().strip(" ")
    x = re.sub(r"[ \t\n\x0b\f\r]+", " ", x)
    x = x.translate(_FOLD)
    for letter, expansion in EXPANSIONS:
        x = x.replace(letter, expansion)
    x = re.sub(r"[^a-z0-9:_\- ]", "", x)
    return re.sub(" +", " ", x).strip(" ")


_WS = "[ \t\n\x0b\f\r]*"
_INT = re.compile(rf"{_WS}([+-]?[0-9]+){_WS}")
_DBL = re.compile(rf"{_WS}([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?|NaN){_WS}")


def python_long(text):
    if text is None:
        return None
    m = _INT.fullmatch(text)
    if not m:
        return None
    value = int(m.group(1))
    return value if -(2**63) <= value < 2**63 else None


def python_double(text):
    if text is None:
        return None
    m = _DBL.fullmatch(text)
    return float(m.group(1)) if m else None


numberish = st.builds(
    lambda ws1, sign, whole, frac, exp, ws2: f"{ws1}{sign}{whole}{frac}{exp}{ws2}",
    st.sampled_from(["", " ", "\t", "  "]),
    st.sampled_from(["", "+", "-", "--"]),
    st.sampled_from(["", "0", "7", "12", "1609459200", "99999999999999999999"]),
    st.sampled_from(["", ".", ".5", ".25", ",5"]),
    st.sampled_from(["", "e3", "E-2", "e", "d"]),
    st.sampled_from(["", " ", "\n", "x"]),
)
texts = st.one_of(numberish, st.text(alphabet="0123456789.eE+- NaNnul/", max_size=8), st.none())


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=LETTERS, max_size=30), min_size=50, max_size=200))
def test_ascii_key_matches_plain_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    got = [r[0] for r in df.select(ascii_key("x")).collect()]
    assert got == [python_key(v) for v in values]
    again = [r[0] for r in spark.createDataFrame([(v,) for v in got], "x string").select(ascii_key("x")).collect()]
    assert again == got


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=50, max_size=200))
def test_number_parsing_matches_plain_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x string")
    rows = df.select(to_long("x").alias("n"), to_double("x").alias("d")).collect()
    for value, row in zip(values, rows):
        assert row.n == python_long(value), value
        want = python_double(value)
        if want is not None and math.isnan(want):
            assert math.isnan(row.d), value
        else:
            assert row.d == want, value
