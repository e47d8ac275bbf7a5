"""Column expressions: strict number parsing, text keys, dates and quality rules.

Every function here returns a :class:`pyspark.sql.Column` built from Spark's
own SQL functions, so it runs inside whole-stage code generation.
"""

from shelfmart.functions.dates import calendar_parts, epoch_to_date
from shelfmart.functions.numbers import to_double, to_long
from shelfmart.functions.rules import (
    anomaly_json,
    any_anomaly,
    salt_out_of_bounds,
    salt_sodium_inconsistent,
    salt_sodium_ratio,
    sugars_out_of_bounds,
)
from shelfmart.functions.text import (
    ascii_key,
    blank_to_null,
    brand_key,
    category_key,
    country_key,
    first_tag,
)

__all__ = [
    "anomaly_json",
    "any_anomaly",
    "ascii_key",
    "blank_to_null",
    "brand_key",
    "calendar_parts",
    "category_key",
    "country_key",
    "epoch_to_date",
    "first_tag",
    "salt_out_of_bounds",
    "salt_sodium_inconsistent",
    "salt_sodium_ratio",
    "sugars_out_of_bounds",
    "to_double",
    "to_long",
]
