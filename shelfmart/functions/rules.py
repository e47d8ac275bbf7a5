"""Nutritional quality rules. Rules flag rows; they never drop or correct them.

Comparisons follow Spark's double semantics: NaN compares above every number,
so a NaN value breaks an upper bound. A null value never fires a rule.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid ranges per 100 g; both bounds are valid values.
SUGARS_RANGE = (0.0, 100.0)
SALT_RANGE = (0.0, 25.0)

# Salt is sodium times 2.5; the ratio of the two must lie in this band.
SALT_PER_SODIUM = 2.5
RATIO_BAND = (0.8, 1.2)

ANOMALY_TRUE = '{"anomaly":true}'
ANOMALY_FALSE = '{"anomaly":false}'


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _outside(value: Column, lo: float, hi: float) -> Column:
    return F.coalesce((value < F.lit(lo)) | (value > F.lit(hi)), F.lit(False))


def sugars_out_of_bounds(sugars: str | Column = "sugars_100g") -> Column:
    return _outside(_col(sugars), *SUGARS_RANGE)


def salt_out_of_bounds(salt: str | Column = "salt_100g") -> Column:
    return _outside(_col(salt), *SALT_RANGE)


def salt_sodium_ratio(salt: str | Column = "salt_100g", sodium: str | Column = "sodium_100g") -> Column:
    """salt / (sodium * 2.5) when sodium is positive and salt present, else null.

    The expression order is fixed and the value unrounded, so 0.6 salt with
    0.3 sodium gives 0.7999999999999999.
    """
    salt, sodium = _col(salt), _col(sodium)
    return F.when(
        (sodium > F.lit(0.0)) & salt.isNotNull(), salt / (sodium * F.lit(SALT_PER_SODIUM))
    )


def salt_sodium_inconsistent(salt: str | Column = "salt_100g", sodium: str | Column = "sodium_100g") -> Column:
    return _outside(salt_sodium_ratio(salt, sodium), *RATIO_BAND)


def any_anomaly() -> Column:
    return sugars_out_of_bounds() | salt_out_of_bounds() | salt_sodium_inconsistent()


def anomaly_json(flag: Column | None = None) -> Column:
    """The exact JSON text ``{"anomaly":true}`` or ``{"anomaly":false}``; never null."""
    flag = any_anomaly() if flag is None else flag
    return F.when(flag, F.lit(ANOMALY_TRUE)).otherwise(F.lit(ANOMALY_FALSE))
