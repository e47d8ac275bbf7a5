"""Constraint audits of the mart: keys, required columns, text widths and references.

Each check reports a count of violations; rows are never fixed or dropped.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmart.layout import BRAND_KEY_LENGTH, CATEGORY_KEY_LENGTH, COUNTRY_KEY_LENGTH, GRADE_LENGTH

UNIQUE = {
    "dim_brand": ["brand_key", "brand_id"],
    "dim_country": ["country_code", "country_id"],
    "dim_category": ["category_code", "category_id"],
    "dim_time": ["date_value", "time_id"],
    "dim_product": ["product_code", "product_id"],
}
NOT_NULL = {
    "dim_brand": ["brand_key"],
    "dim_country": ["country_code"],
    "dim_category": ["category_code"],
    "dim_time": ["date_value"],
    "dim_product": ["product_code"],
}
MAX_LENGTH = {
    "dim_brand": {"brand_name": BRAND_KEY_LENGTH, "brand_key": BRAND_KEY_LENGTH},
    "dim_country": {"country_code": COUNTRY_KEY_LENGTH},
    "dim_category": {"category_code": CATEGORY_KEY_LENGTH},
    "dim_product": {
        "product_code": 64,
        "nutriscore_grade": GRADE_LENGTH,
        "ecoscore_grade": GRADE_LENGTH,
        "nova_group": GRADE_LENGTH,
    },
}
FOREIGN_KEYS = {
    "brand_id": "dim_brand",
    "country_id": "dim_country",
    "category_id": "dim_category",
    "time_id": "dim_time",
}


def _stacked(totals: DataFrame, table: str, checks: list[tuple[str, str]]) -> DataFrame:
    """One row per check from one row of totals, whose columns are named ``column__rule``."""
    cells = ", ".join(f"'{column}', '{rule}', `{column}__{rule}`" for column, rule in checks)
    rows = totals.selectExpr(f"stack({len(checks)}, {cells}) as (column_name, rule, violations)")
    return rows.select(F.lit(table).alias("table_name"), "column_name", "rule", F.col("violations").cast("bigint"))


def audit_columns(df: DataFrame, table: str) -> DataFrame:
    """Null and over-width counts of one table, in one aggregation pass."""
    rules = {(c, "not_null"): F.col(c).isNull() for c in NOT_NULL.get(table, [])}
    rules |= {(c, "max_length"): F.length(F.col(c)) > width for c, width in MAX_LENGTH.get(table, {}).items()}
    totals = df.agg(*[F.count_if(broken).alias(f"{column}__{rule}") for (column, rule), broken in rules.items()])
    return _stacked(totals, table, list(rules))


def audit_values(df: DataFrame, table: str, parents: dict[str, DataFrame]) -> DataFrame:
    """Repeated keys and dangling references of one table, in one pass over it.

    ``unique`` counts the distinct non-null values that occur more than once, ``foreign_key``
    the rows whose non-null reference has no row in the table of ``parents`` by that column.
    Values are counted before the join, so one shared by many rows reaches it as a single row.
    """
    checks = [(c, "unique") for c in UNIQUE[table]] + [(c, "foreign_key") for c in parents]
    cells = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c, _ in checks])
    counts = df.select(F.inline(cells)).where("value is not null").groupBy("column", "value").agg(F.count("*").alias("n"))
    if parents:
        ids = [p.select(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c, p in parents.items()]
        known = reduce(DataFrame.unionByName, ids).distinct().withColumn("known", F.lit(True))
        counts = counts.join(known, ["column", "value"], "left")
    violations = {
        "unique": lambda c: F.count_if((F.col("column") == c) & (F.col("n") > 1)),
        "foreign_key": lambda c: F.coalesce(
            F.sum(F.when((F.col("column") == c) & F.col("known").isNull(), F.col("n"))), F.lit(0)
        ),
    }
    return _stacked(counts.agg(*[violations[rule](c).alias(f"{c}__{rule}") for c, rule in checks]), table, checks)


def audit_mart(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per check: (table_name, column_name, rule, violations)."""
    references = {column: tables[parent] for column, parent in FOREIGN_KEYS.items()}
    checks = [audit_values(tables[t], t, references if t == "dim_product" else {}) for t in UNIQUE]
    checks += [audit_columns(tables[t], t) for t in UNIQUE]
    return reduce(DataFrame.unionByName, checks)
