"""Type-2 product history, the nutrition fact table, history merges and audits.

A product's versions come from walking its records by date: one record per
(code, date) is kept by the usual newest-record rule, and a version starts at
the first record and wherever the name or a dimension key changes (null-safe).
Both the history and the fact table derive from the same walk, so the version
of each dated record is known by a running count and found with an equi-join,
never with a range join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfmart.functions.dates import epoch_to_date
from shelfmart.layout import HISTORY_COLUMNS, MEASURE_COLUMNS, SNAPSHOT_COLUMNS
from shelfmart.operators.dims import with_keys
from shelfmart.operators.ids import assign_dense_ids, max_id
from shelfmart.operators.latest import latest_per_key, newest_first
from shelfmart.operators.lookup import lookup_ids
from shelfmart.operators.scoring import score
from shelfmart.session import materialize_table

VERSION_ATTRIBUTES = ["product_name_clean", "brand_key", "category_key", "country_key"]


def _differs(columns: list[str], other: str) -> Column:
    """True when any column differs null-safely from its ``other``-prefixed twin."""
    return reduce(lambda a, b: a | b, [~F.col(c).eqNullSafe(F.col(f"{other}{c}")) for c in columns])


def daily_records(clean: DataFrame) -> DataFrame:
    """One record per (code, date): the newest of that day; undated records dropped."""
    keyed = with_keys(clean)
    return latest_per_key(keyed.where(F.col("date_value").isNotNull()), ["code", "date_value"], newest_first())


def walk_versions(daily: DataFrame) -> DataFrame:
    """Daily records with ``_starts`` (a version opens here) and ``_version`` (running number)."""
    by_date = Window.partitionBy("code").orderBy("date_value")
    prev = daily.select(
        "*", *[F.lag(c).over(by_date).alias(f"_prev_{c}") for c in VERSION_ATTRIBUTES],
        F.lag("date_value").over(by_date).alias("_prev_date"),
    )
    starts = F.col("_prev_date").isNull() | _differs(VERSION_ATTRIBUTES, "_prev_")
    flagged = prev.withColumn("_starts", starts.cast("int"))
    running = Window.partitionBy("code").orderBy("date_value").rowsBetween(Window.unboundedPreceding, 0)
    return flagged.withColumn("_version", F.sum("_starts").over(running)).drop(
        *[f"_prev_{c}" for c in VERSION_ATTRIBUTES], "_prev_date"
    )


def _undated_versions(clean: DataFrame, daily: DataFrame) -> DataFrame:
    """Codes without any dated record: their newest record, as a version with null dates.

    Only undated records can belong to such a code, so they alone are reduced
    to the newest per code (limited before the shuffle) and then joined
    against the dated codes, one row per code.
    """
    keyed = with_keys(clean).where(F.col("date_value").isNull())
    newest = latest_per_key(keyed, ["code"], newest_first())
    latest = newest.join(daily.select("code").distinct(), "code", "left_anti")
    return latest.select(
        "code",
        *VERSION_ATTRIBUTES,
        F.lit(None).cast("date").alias("effective_from"),
        F.lit(None).cast("date").alias("effective_to"),
        F.lit(1).alias("is_current"),
        F.lit(None).cast("bigint").alias("_version"),
    )


def version_rows(walked: DataFrame, clean: DataFrame) -> DataFrame:
    """Versions of every code: validity dates and current flag, ids not yet assigned."""
    starts = walked.where(F.col("_starts") == 1)
    by_from = Window.partitionBy("code").orderBy("date_value")
    dated = starts.select(
        "code",
        *VERSION_ATTRIBUTES,
        F.col("date_value").alias("effective_from"),
        F.lead("date_value").over(by_from).alias("effective_to"),
        "_version",
    ).withColumn("is_current", F.col("effective_to").isNull().cast("int"))
    return dated.unionByName(_undated_versions(clean, walked))


def version_ids(walked: DataFrame, clean: DataFrame) -> DataFrame:
    """``product_sk`` 1..n by (code, effective_from) of every version (code, ``_version``).

    A code without any dated record has one version, whose ``_version`` is null.
    """
    keys = version_rows(walked, clean).select("code", "effective_from", "_version")
    return assign_dense_ids(keys, ["code", "effective_from"], "product_sk").select("product_sk", "code", "_version")


def product_history(
    walked: DataFrame, clean: DataFrame, ids: DataFrame, brand: DataFrame, category: DataFrame, country: DataFrame
) -> DataFrame:
    """Type-2 history rows, with the ids of :func:`version_ids`.

    The dimensions are built from all clean revisions by the caller.
    """
    versions = version_rows(walked, clean)
    versions = lookup_ids(versions, brand, "brand_key", "brand_key", "brand_id")
    versions = lookup_ids(versions, category, "category_key", "category_code", "category_id")
    versions = lookup_ids(versions, country, "country_key", "country_code", "country_id")
    numbered = ids.withColumnsRenamed({"code": "_id_code", "_version": "_id_version"})
    same = (F.col("code") == F.col("_id_code")) & F.col("_version").eqNullSafe(F.col("_id_version"))
    return versions.join(numbered, same).select(
        "product_sk",
        "code",
        F.col("product_name_clean").alias("product_name"),
        F.col("brand_id").alias("brand_sk"),
        F.col("category_id").alias("primary_category_sk"),
        F.col("country_id").alias("country_sk"),
        "effective_from",
        "effective_to",
        "is_current",
    ).select(*HISTORY_COLUMNS)


def nutrition_snapshot(walked: DataFrame, ids: DataFrame, time: DataFrame) -> DataFrame:
    """One fact row per kept dated (code, date) record, tied to that day's version in ``ids``."""
    fact_ids = assign_dense_ids(walked.select("code", "date_value"), ["code", "date_value"], "fact_id")
    facts = score(walked).join(fact_ids, ["code", "date_value"])
    facts = facts.join(ids.where(F.col("_version").isNotNull()), ["code", "_version"], "left")
    facts = lookup_ids(facts, time, "date_value", "date_value", "time_id")
    return facts.withColumn("time_sk", F.col("time_id")).select(*SNAPSHOT_COLUMNS)


def current_versions(history: DataFrame) -> DataFrame:
    """Each code's current version: ``is_current = 1``, latest start, then greatest id."""
    order = [F.col("effective_from").desc_nulls_last(), F.col("product_sk").desc()]
    return latest_per_key(history.where(F.col("is_current") == 1), ["code"], order)


def merge_history(previous: DataFrame, products: DataFrame) -> DataFrame:
    """Type-2 merge of current product rows into a previous history.

    ``products`` has one row per code with ``product_name``, ``brand_sk``,
    ``primary_category_sk``, ``country_sk`` and the change date ``d``. A code
    without a current version gets one from ``d``, unless one of its closed
    versions ends after ``d``; a code whose current version started before
    ``d`` and differs null-safely is closed at ``d`` and a new version opens.
    A null start is before every date and a null end after. New versions are
    numbered after the previous maximum id by code. Rows with a null ``d``
    change nothing; a rerun changes nothing.
    """
    attrs = ["product_name", "brand_sk", "primary_category_sk", "country_sk"]
    current = current_versions(previous).select(
        "code", "product_sk", "effective_from", *[F.col(a).alias(f"_cur_{a}") for a in attrs]
    )
    dated = products.where(F.col("d").isNotNull())
    never = F.lit("9999-12-31").cast("date")
    ends = previous.groupBy("code").agg(F.max(F.coalesce("effective_to", never)).alias("_last_end"))
    joined = dated.join(current, "code", "left").join(ends, "code", "left")
    is_later = F.coalesce(F.col("d") > F.col("effective_from"), F.lit(True))
    opens = F.when(
        F.col("product_sk").isNull(), F.coalesce(F.col("_last_end") <= F.col("d"), F.lit(True))
    ).otherwise(is_later & _differs(attrs, "_cur_"))
    # Written once: two later steps read it.
    changes = materialize_table(joined.where(opens))
    closings = changes.where(F.col("product_sk").isNotNull()).select(
        "product_sk", F.col("d").alias("_closed_at")
    )
    kept = previous.join(closings, "product_sk", "left").select(
        "product_sk",
        "code",
        "product_name",
        "brand_sk",
        "primary_category_sk",
        "country_sk",
        "effective_from",
        F.coalesce(F.col("_closed_at"), F.col("effective_to")).alias("effective_to"),
        F.when(F.col("_closed_at").isNotNull(), F.lit(0)).otherwise(F.col("is_current")).alias("is_current"),
    )
    new_rows = changes.select(
        "code",
        *attrs,
        F.col("d").alias("effective_from"),
        F.lit(None).cast("date").alias("effective_to"),
        F.lit(1).alias("is_current"),
    )
    start = max_id(previous, "product_sk") + 1
    added = assign_dense_ids(new_rows, ["code"], "product_sk", start=start)
    return kept.unionByName(added.select(*HISTORY_COLUMNS))


def validity_problems(history: DataFrame) -> DataFrame:
    """(code, problem, rows) for every type-2 rule a code's history breaks.

    Overlaps are found with a sweep per code ordered by start: a version
    intersects an earlier one when some earlier end lies after its start, and a
    later one when the next start lies before its end. No pairs are formed.
    """
    lo, hi = F.col("effective_from"), F.col("effective_to")
    nonempty = hi.isNull() | lo.isNull() | (hi > lo)
    order = Window.partitionBy("code").orderBy(lo.asc_nulls_first(), hi.asc_nulls_last(), F.col("product_sk"))
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    ranged = history.where(nonempty).select(
        "code",
        "product_sk",
        lo.alias("lo"),
        hi.alias("hi"),
        F.max(F.coalesce(hi, F.lit("9999-12-31").cast("date"))).over(earlier).alias("_max_end_before"),
        F.count(F.lit(1)).over(earlier).alias("_n_before"),
        F.count(F.when(hi.isNull(), 1)).over(earlier).alias("_open_before"),
        F.lead(F.coalesce(lo, F.lit("0001-01-01").cast("date"))).over(order).alias("_next_start"),
    )
    lo_v = F.coalesce(F.col("lo"), F.lit("0001-01-01").cast("date"))
    hi_open = F.col("hi").isNull()
    hits_earlier = (F.col("_n_before") > 0) & (
        (F.col("_open_before") > 0) | (F.col("_max_end_before") > lo_v)
    )
    hits_later = F.col("_next_start").isNotNull() & (hi_open | (F.col("_next_start") < F.col("hi")))
    overlaps = ranged.groupBy("code").agg(F.count_if(hits_earlier | hits_later).alias("overlap"))
    per_code = history.groupBy("code").agg(
        F.count_if(F.col("is_current") == 1).alias("current_count"),
        F.count_if(hi.isNotNull() & lo.isNotNull() & (hi <= lo)).alias("empty_range"),
        F.count_if((hi.isNull() & (F.col("is_current") == 0)) | (hi.isNotNull() & (F.col("is_current") == 1))).alias(
            "open_not_current"
        ),
    )
    joined = per_code.join(overlaps, "code", "left").fillna(0, ["overlap"])
    stacked = joined.selectExpr(
        "code",
        "stack(4, 'current_count', current_count, current_count <> 1, "
        "'overlap', overlap, overlap > 0, "
        "'empty_range', empty_range, empty_range > 0, "
        "'open_not_current', open_not_current, open_not_current > 0) as (problem, rows, broken)",
    )
    return stacked.where("broken").select("code", "problem", F.col("rows").cast("bigint"))


def dangling_references(history: DataFrame, references: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Per reference column: non-null values, rows without a parent, distinct such values.

    Rows are counted per value before the join with the parent ids, so a value
    held by many rows costs one row in the join.
    """
    frames = []
    for column, parent, parent_id in references:
        parents = parent.select(F.col(parent_id).alias(column), F.lit(True).alias("_has_parent")).distinct()
        values = history.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
        missing = F.col("_has_parent").isNull()
        counts = values.join(parents, column, "left").agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("non_null"),
            F.coalesce(F.sum(F.when(missing, F.col("_n"))), F.lit(0)).cast("bigint").alias("dangling"),
            F.count_if(missing).cast("bigint").alias("dangling_values"),
        )
        frames.append(counts.select(F.lit(column).alias("column_name"), "non_null", "dangling", "dangling_values"))
    return reduce(DataFrame.unionByName, frames)


def changed_brand(history: DataFrame) -> DataFrame:
    """Codes whose versions carry at least two distinct non-null brand ids."""
    per_code = history.groupBy("code").agg(
        F.count_distinct("brand_sk").cast("bigint").alias("brands"), F.count(F.lit(1)).cast("bigint").alias("versions")
    )
    return per_code.where(F.col("brands") >= 2)


def current_mismatch(silver: DataFrame, history: DataFrame) -> DataFrame:
    """Silver codes whose history lacks exactly one current version or disagrees on the name."""
    per_code = history.groupBy("code").agg(
        F.count_if(F.col("is_current") == 1).alias("current_versions"),
        F.max(F.when(F.col("is_current") == 1, F.col("product_name"))).alias("_current_name"),
    )
    joined = silver.select("code", F.col("product_name_clean").alias("silver_name")).join(per_code, "code", "left")
    versions = F.coalesce(F.col("current_versions"), F.lit(0)).cast("bigint")
    history_name = F.when(versions == 1, F.col("_current_name"))
    out = joined.select("code", versions.alias("current_versions"), "silver_name", history_name.alias("history_name"))
    return out.where((F.col("current_versions") != 1) | ~F.col("silver_name").eqNullSafe(F.col("history_name")))


_VERSION_FIELDS = ["product_sk", "effective_from", "effective_to", "is_current", "product_name", "brand_sk",
                   "primary_category_sk", "country_sk"]
_ATTRS = ["product_name", "brand_sk", "primary_category_sk", "country_sk"]


def _version_struct(sk, start, end, attrs: dict) -> Column:
    return F.struct(
        sk.cast("bigint").alias("product_sk"),
        start.cast("date").alias("effective_from"),
        end.cast("date").alias("effective_to"),
        F.lit(1).alias("is_current"),
        attrs["product_name"].cast("string").alias("product_name"),
        attrs["brand_sk"].cast("bigint").alias("brand_sk"),
        attrs["primary_category_sk"].cast("bigint").alias("primary_category_sk"),
        attrs["country_sk"].cast("bigint").alias("country_sk"),
    )


def replay_daily(previous: DataFrame, events: DataFrame) -> DataFrame:
    """Replay per-day change events into a type-2 history, one merge per arrival day.

    ``events`` has at most one row per (code, day): ``day`` (arrival date),
    ``op`` ('upsert' or 'delete'), the change date ``d`` and the four version
    attributes. Per code, the days are folded in order with Spark's
    ``aggregate`` function: an upsert opens a version when the code has no open
    one, or closes the open one at ``d`` and opens a new one when ``d`` is after
    its start (a null start is before every date) and an attribute differs
    (null-safe); a delete closes the open
    version on its arrival day, or the day after its start if that is later. An
    upsert dated before the last closing date is older than what closed the
    product and never reopens it. A code's event list holds one entry per arrival
    day, so its size is bounded by the length of the replayed period.
    """
    current = current_versions(previous)
    start_versions = current.select(
        "code", _version_struct(F.col("product_sk"), F.col("effective_from"), F.col("effective_to"),
                                {a: F.col(a) for a in _ATTRS}).alias("_cur")
    )
    per_code = events.groupBy("code").agg(
        F.array_sort(F.collect_list(F.struct("day", "op", "d", *_ATTRS))).alias("_events")
    )
    closed = previous.groupBy("code").agg(F.max("effective_to").alias("_closed"))
    joined = per_code.join(start_versions, "code", "left").join(closed, "code", "left")
    template = _version_struct(F.lit(None), F.lit(None), F.lit(None), {a: F.lit(None) for a in _ATTRS})
    empty = F.filter(F.array(template), lambda v: F.lit(False))
    initial = F.struct(
        F.col("_cur").isNotNull().alias("open"),
        F.col("_closed").alias("closed"),
        F.when(F.col("_cur").isNotNull(), F.array(F.col("_cur"))).otherwise(empty).alias("versions"),
    )

    def step(state: Column, e: Column) -> Column:
        versions = state["versions"]
        size = F.size(versions)
        last = F.element_at(versions, -1)
        head = F.slice(versions, F.lit(1), size - 1)
        differs = reduce(lambda a, b: a | b, [~last[a].eqNullSafe(e[a]) for a in _ATTRS])
        is_upsert = (e["op"] == F.lit("upsert")) & e["d"].isNotNull()
        opens_first = is_upsert & ~state["open"] & (state["closed"].isNull() | (e["d"] >= state["closed"]))
        is_later = F.coalesce(e["d"] > last["effective_from"], F.lit(True))
        opens_change = is_upsert & state["open"] & is_later & differs
        closes = (e["op"] == F.lit("delete")) & state["open"]
        closing = F.greatest(e["day"], F.date_add(last["effective_from"], 1))
        fresh = _version_struct(F.lit(None), e["d"], F.lit(None), {a: e[a] for a in _ATTRS})

        def closed_at(end: Column) -> Column:
            return last.withField("effective_to", end).withField("is_current", F.lit(0))

        new_versions = (
            F.when(opens_first, F.concat(versions, F.array(fresh)))
            .when(opens_change, F.concat(head, F.array(closed_at(e["d"]), fresh)))
            .when(closes, F.concat(head, F.array(closed_at(closing))))
            .otherwise(versions)
        )
        new_open = F.when(opens_first | opens_change, F.lit(True)).when(closes, F.lit(False)).otherwise(state["open"])
        new_closed = F.when(closes, closing).otherwise(state["closed"])
        return F.struct(new_open.alias("open"), new_closed.alias("closed"), new_versions.alias("versions"))

    folded = joined.select("code", F.aggregate("_events", initial, step)["versions"].alias("_versions"))
    # A plain explode would have Spark filter out empty lists first, and fold each product anew to find them.
    exploded = folded.select("code", F.explode_outer("_versions").alias("_v")).where(F.col("_v").isNotNull())
    versions = exploded.select("code", *[F.col(f"_v.{f}").alias(f) for f in _VERSION_FIELDS])
    # Written once: the fold feeds both the updated and the added versions.
    versions = materialize_table(versions)
    closings = versions.where(F.col("product_sk").isNotNull() & (F.col("is_current") == 0)).select(
        "product_sk", F.col("effective_to").alias("_new_to"), F.col("is_current").alias("_new_current")
    )
    kept = previous.join(closings, "product_sk", "left").select(
        "product_sk",
        "code",
        *_ATTRS,
        "effective_from",
        F.when(F.col("_new_current").isNotNull(), F.col("_new_to")).otherwise(F.col("effective_to")).alias(
            "effective_to"
        ),
        F.coalesce(F.col("_new_current"), F.col("is_current")).alias("is_current"),
    )
    added = versions.where(F.col("product_sk").isNull()).drop("product_sk")
    start = max_id(previous, "product_sk") + 1
    numbered = assign_dense_ids(added, ["code", "effective_from"], "product_sk", start=start)
    return kept.select(*HISTORY_COLUMNS).unionByName(numbered.select(*HISTORY_COLUMNS))


def versions_on(days: DataFrame, history: DataFrame) -> DataFrame:
    """The version of each product that is valid on a day: code, date_value and product_sk.

    ``days`` has code and date_value. A version is valid from its start until the day before its
    end, a null date being unbounded on its side; of several valid ones the greatest id counts.
    Days without a valid version are left out.
    """
    versions = history.select(F.col("code").alias("_code"), "product_sk", "effective_from", "effective_to")
    valid = (
        (F.col("code") == F.col("_code"))
        & F.coalesce(F.col("effective_from") <= F.col("date_value"), F.lit(True))
        & F.coalesce(F.col("date_value") < F.col("effective_to"), F.lit(True))
    )
    found = days.select("code", "date_value").join(versions, valid)
    return found.groupBy("code", "date_value").agg(F.max("product_sk").alias("product_sk"))


def delivered_measures(deliveries: DataFrame, history: DataFrame) -> DataFrame:
    """Measures of delivered upserts as facts: product_sk, date_value and the measures.

    ``deliveries`` are converted and usable. Per product and modification date the upsert that
    wins over the others is kept, however late it arrived; undated ones and those without a
    version valid on their date give no fact.
    """
    order = [F.col(c).desc_nulls_last() for c in ("last_modified_t", "received_at", "delivery_id")]
    dated = deliveries.where("op = 'upsert'").withColumn("date_value", epoch_to_date("last_modified_t"))
    newest = latest_per_key(dated.where("date_value is not null"), ["code", "date_value"], order)
    facts = score(newest).join(versions_on(newest, history), ["code", "date_value"])
    return facts.select("product_sk", "date_value", *MEASURE_COLUMNS)
