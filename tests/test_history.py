"""Type-2 history: properties of the build, merge reruns, the daily replay and the audits."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from shelfmart.functions.dates import epoch_to_date
from shelfmart.layout import HISTORY_COLUMNS
from shelfmart.operators.deltas import converted_deliveries, dedup_deliveries, usable
from shelfmart.operators.history import delivered_measures, merge_history, replay_daily, validity_problems, versions_on
from shelfmart.plans import history as history_jobs
from shelfmart.sources.feed import read_table

D = dt.date


@pytest.fixture(scope="module")
def built(spark, tables):
    return history_jobs.history_of(spark, tables, "test_history_build")


def test_history_properties(built):
    h = built.history
    assert h.count() == h.select("product_sk").distinct().count()
    ids = sorted(r.product_sk for r in h.select("product_sk").collect())
    assert ids == list(range(1, len(ids) + 1))
    current = h.groupBy("code").agg(F.sum("is_current").alias("n"))
    assert current.where(F.col("n") != 1).count() == 0
    assert validity_problems(h).count() == 0


def test_snapshot_ties_each_record_to_its_valid_version(built):
    facts = built.snapshot.join(built.dim_time.select(F.col("time_id").alias("time_sk"), "date_value"), "time_sk")
    joined = facts.join(built.history.select("product_sk", "effective_from", "effective_to"), "product_sk")
    outside = joined.where(
        (F.col("date_value") < F.col("effective_from"))
        | (F.col("effective_to").isNotNull() & (F.col("date_value") >= F.col("effective_to")))
    )
    assert outside.count() == 0
    assert facts.count() == built.snapshot.count()


def _history(spark, rows):
    return spark.createDataFrame(
        rows,
        "product_sk long, code string, product_name string, brand_sk long, primary_category_sk long, "
        "country_sk long, effective_from date, effective_to date, is_current int",
    )


def test_merge_closes_changed_versions_and_reruns_to_nothing(spark):
    previous = _history(
        spark,
        [
            (1, "a", "A", 1, None, None, D(2020, 1, 1), None, 1),
            (2, "b", "B", 2, None, None, D(2020, 1, 1), D(2021, 1, 1), 0),
            (3, "b", "B2", 2, None, None, D(2021, 1, 1), None, 1),
        ],
    )
    products = spark.createDataFrame(
        [
            ("a", "A", 1, None, None, D(2022, 5, 1)),
            ("b", "B3", 2, None, None, D(2022, 5, 1)),
            ("c", "C", None, None, None, D(2022, 5, 2)),
            ("d", "D", None, None, None, None),
        ],
        "code string, product_name string, brand_sk long, primary_category_sk long, country_sk long, d date",
    )
    merged = merge_history(previous, products)
    rows = {r.product_sk: r for r in merged.collect()}
    assert rows[3].effective_to == D(2022, 5, 1) and rows[3].is_current == 0
    assert rows[1].effective_to is None and rows[1].is_current == 1
    assert {(r.code, r.effective_from) for r in rows.values() if r.product_sk > 3} == {
        ("b", D(2022, 5, 1)),
        ("c", D(2022, 5, 2)),
    }
    assert sorted(r.product_sk for r in rows.values()) == [1, 2, 3, 4, 5]
    again = merge_history(merged, products)
    assert sorted(tuple(r) for r in again.collect()) == sorted(tuple(r) for r in merged.collect())


def brute_force_replay(previous_rows, events):
    """Day-by-day replay written as a plain loop, one code at a time."""
    by_code = {}
    for r in previous_rows:
        by_code.setdefault(r[1], []).append(list(r))
    next_id = max(r[0] for r in previous_rows) + 1
    new_rows = []
    for code in sorted({e[0] for e in events}):
        versions = by_code.get(code, [])
        current = [v for v in versions if v[8] == 1]
        current.sort(key=lambda v: (v[6] or D.min, v[0]))
        open_version = current[-1] if current else None
        closed = max((v[7] for v in versions if v[7]), default=D.min)
        for _, day, op, d, *attrs in sorted((e for e in events if e[0] == code), key=lambda e: e[1]):
            if op == "upsert" and d is not None:
                if open_version is None:
                    if d < closed:
                        continue
                    open_version = [None, code, *attrs, d, None, 1]
                    new_rows.append(open_version)
                elif d > (open_version[6] or D.min) and attrs != open_version[2:6]:
                    open_version[7], open_version[8] = d, 0
                    open_version = [None, code, *attrs, d, None, 1]
                    new_rows.append(open_version)
            elif op == "delete" and open_version is not None:
                closed = max(day, (open_version[6] or D.min) + dt.timedelta(days=1))
                open_version[7], open_version[8] = closed, 0
                open_version = None
    for row in sorted(new_rows, key=lambda v: (v[1], v[6])):
        row[0] = next_id
        next_id += 1
    out = [tuple(v) for vs in by_code.values() for v in vs] + [tuple(v) for v in new_rows]
    return sorted(out, key=lambda v: v[0])


def test_replay_matches_brute_force(spark):
    # History rows and change events made up for the test.
    previous_rows = [
        (1, "a", "A", 1, None, None, D(2024, 1, 1), None, 1),
        (2, "b", "B", 2, None, None, D(2024, 1, 1), None, 1),
        (3, "c", "C", None, None, None, D(2023, 1, 1), D(2024, 1, 1), 0),
        (4, "c", "C", None, None, None, D(2024, 1, 1), None, 1),
        (5, "e", "E", None, None, None, D(2024, 1, 1), None, 1),
        (6, "f", "F", None, None, None, None, None, 1),
        (7, "g", "G", None, None, None, None, D(2099, 1, 1), 1),
        (8, "h", "H", None, None, None, None, None, 1),
    ]
    events = [
        ("f", D(2026, 7, 1), "upsert", D(2026, 7, 1), "F2", None, None, None),
        ("g", D(2026, 7, 1), "upsert", D(2026, 7, 1), "G", None, None, None),
        ("h", D(2026, 7, 2), "delete", None, None, None, None, None),
        ("a", D(2026, 7, 1), "upsert", D(2026, 6, 30), "A2", 1, None, None),
        ("a", D(2026, 7, 2), "upsert", D(2026, 7, 2), "A2", 1, None, None),
        ("a", D(2026, 7, 3), "upsert", D(2026, 7, 3), "A3", 1, None, None),
        ("b", D(2026, 7, 1), "delete", D(2026, 7, 1), None, None, None, None),
        ("b", D(2026, 7, 5), "upsert", D(2026, 7, 4), "B2", 2, None, None),
        ("c", D(2026, 7, 2), "upsert", D(2023, 6, 1), "C-old", None, None, None),
        ("d", D(2026, 7, 1), "upsert", D(2026, 7, 1), "D", None, 7, None),
        ("d", D(2026, 7, 2), "delete", None, None, None, None, None),
        ("d", D(2026, 7, 3), "delete", None, None, None, None, None),
        ("e", D(2026, 7, 4), "upsert", None, "E2", None, None, None),
    ]
    previous = _history(spark, previous_rows)
    ev = spark.createDataFrame(
        events,
        "code string, day date, op string, d date, product_name string, brand_sk long, "
        "primary_category_sk long, country_sk long",
    )
    got = sorted((tuple(r) for r in replay_daily(previous, ev).select(*HISTORY_COLUMNS).collect()), key=lambda v: v[0])
    assert got == brute_force_replay(previous_rows, events)


def test_validity_audit_finds_seeded_problems(spark):
    history = _history(
        spark,
        [
            (1, "ok", "x", None, None, None, D(2020, 1, 1), D(2021, 1, 1), 0),
            (2, "ok", "x", None, None, None, D(2021, 1, 1), None, 1),
            (3, "two", "x", None, None, None, D(2020, 1, 1), None, 1),
            (4, "two", "x", None, None, None, D(2020, 6, 1), None, 1),
            (5, "none", "x", None, None, None, D(2020, 1, 1), D(2020, 1, 1), 0),
            (6, "flag", "x", None, None, None, D(2020, 1, 1), None, 0),
            (7, "flag", "x", None, None, None, D(2019, 1, 1), D(2019, 6, 1), 1),
        ],
    )
    got = {(r.code, r.problem): r.rows for r in validity_problems(history).collect()}
    assert got == {
        ("two", "current_count"): 2,
        ("two", "overlap"): 2,
        ("none", "current_count"): 0,
        ("none", "empty_range"): 1,
        ("flag", "open_not_current"): 2,
    }


def test_overlap_sweep_matches_pairs(spark):
    import random

    rnd = random.Random(3)
    rows = []
    for i in range(400):
        start = D(2020, 1, 1) + dt.timedelta(days=rnd.randint(0, 40))
        end = None if rnd.random() < 0.2 else start + dt.timedelta(days=rnd.randint(-3, 30))
        rows.append((i + 1, f"c{rnd.randint(0, 40)}", "x", None, None, None,
                     None if rnd.random() < 0.05 else start, end, 1 if end is None else 0))
    got = {r.code: r.rows for r in validity_problems(_history(spark, rows)).collect() if r.problem == "overlap"}
    lo, hi = D.min, D.max
    expected = {}
    for a in rows:
        for b in rows:
            if a[0] != b[0] and a[1] == b[1]:
                if max(a[6] or lo, b[6] or lo) < min(a[7] or hi, b[7] or hi):
                    expected.setdefault(a[1], set()).add(a[0])
    assert got == {k: len(v) for k, v in expected.items()}


def test_merge_job_rerun_changes_nothing(spark, tables):
    first = history_jobs.product_history_merge_job(spark, tables)
    rows = sorted(tuple(r) for r in first.collect())
    second = sorted(tuple(r) for r in history_jobs.product_history_merge_job(spark, tables).collect())
    assert rows == second



def test_stale_upsert_after_a_delete_opens_no_version(spark):
    # Made-up history and events: the product is deleted, then a delivery from before arrives late.
    previous = _history(spark, [(1, "a", "A", 1, None, None, D(2026, 1, 1), None, 1)])
    events = spark.createDataFrame(
        [
            ("a", D(2026, 7, 5), "delete", None, None, None, None, None),
            ("a", D(2026, 7, 6), "upsert", D(2026, 7, 1), "A2", 1, None, None),
        ],
        "code string, day date, op string, d date, product_name string, brand_sk long, "
        "primary_category_sk long, country_sk long",
    )
    replayed = replay_daily(previous, events)
    assert [(r.effective_from, r.effective_to) for r in replayed.collect()] == [(D(2026, 1, 1), D(2026, 7, 5))]
    assert validity_problems(replayed).where("problem in ('overlap', 'empty_range')").count() == 0


def test_merge_after_closed_versions_and_from_an_open_start(spark):
    import datetime as dt

    from shelfmart.operators.history import merge_history

    day = dt.date
    previous = spark.createDataFrame(
        [
            (1, "closed later", "x", 1, 1, 1, day(2024, 1, 1), day(2024, 6, 1), 0),
            (2, "closed before", "x", 1, 1, 1, day(2024, 1, 1), day(2024, 2, 1), 0),
            (3, "no start", "x", 1, 1, 1, None, None, 1),
        ],
        "product_sk bigint, code string, product_name string, brand_sk bigint, primary_category_sk bigint, "
        "country_sk bigint, effective_from date, effective_to date, is_current int",
    )
    products = previous.selectExpr(
        "code", "'y' as product_name", "brand_sk", "primary_category_sk", "country_sk", "date'2024-05-01' as d"
    )
    found = {r.product_sk: (r.code, r.effective_to, r.is_current) for r in merge_history(previous, products).collect()}
    assert found == {
        1: ("closed later", day(2024, 6, 1), 0),
        2: ("closed before", day(2024, 2, 1), 0),
        3: ("no start", day(2024, 5, 1), 0),
        4: ("closed before", None, 1),
        5: ("no start", None, 1),
    }


def test_facts_take_the_version_of_their_day(spark):
    # Versions and deliveries made up for the test: an overlap, open sides, a gap after a delete.
    versions = [
        (1, "a", "A", None, None, None, None, D(2026, 7, 3), 0),
        (2, "a", "A", None, None, None, D(2026, 7, 3), None, 1),
        (3, "a", "A", None, None, None, D(2026, 7, 5), D(2026, 7, 6), 0),
        (4, "b", "B", None, None, None, D(2026, 7, 1), D(2026, 7, 4), 0),
    ]
    days = [("a", D(2026, 7, n)) for n in range(1, 8)] + [("b", D(2026, 7, n)) for n in range(1, 8)] + [("c", D(2026, 7, 1)), ("a", None)]
    found = versions_on(spark.createDataFrame(days, "code string, date_value date"), _history(spark, versions)).collect()
    expected = {}
    for code, day in days:
        valid = [v[0] for v in versions if day and v[1] == code and (v[6] or D.min) <= day < (v[7] or D.max)]
        if valid:
            expected[code, day] = max(valid)
    assert {(r.code, r.date_value): r.product_sk for r in found if r.date_value} == expected


def test_appended_facts_are_stored_once(spark, tables):
    first = history_jobs.nutrition_snapshot_append_job(spark, tables).collect()
    again = history_jobs.nutrition_snapshot_append_job(spark, tables).collect()
    keys = [(r.product_sk, r.date_value) for r in first]
    assert len(keys) == len(set(keys)) > 0 and sorted(map(str, again)) == sorted(map(str, first))

    # A later month repeats one fact with another value and brings a new date.
    row = first[0].asDict()
    location = tempfile.mkdtemp(prefix="facts-")
    frame = lambda rows: spark.createDataFrame(rows, history_jobs.nutrition_snapshot_append_job(spark, tables).schema)
    history_jobs.append_facts(spark, frame([tuple(row.values())]), location)
    later = [tuple((row | {"energy_100g": -1.0}).values()), tuple((row | {"date_value": D(2030, 1, 1)}).values())]
    stored = history_jobs.append_facts(spark, frame(later), location).orderBy("fact_id").collect()
    assert [(r.fact_id, r.time_sk, r.date_value) for r in stored] == [(1, 1, row["date_value"]), (2, 2, D(2030, 1, 1))]
    assert stored[0].energy_100g == row["energy_100g"]


def test_delivered_measures_match_a_plain_loop(spark, tables):
    deliveries = converted_deliveries(dedup_deliveries(read_table(spark, tables, "feed_deltas"))).where(usable())
    history = read_table(spark, tables, "product_history_prev")
    versions, newest = {}, {}
    for v in history.collect():
        versions.setdefault(v.code, []).append(v)
    low = dt.datetime.min
    for r in deliveries.withColumn("d", epoch_to_date("last_modified_t")).where("op = 'upsert' and d is not null").collect():
        rank = (r.last_modified_t, r.received_at or low, r.delivery_id)
        if (r.code, r.d) not in newest or rank > newest[r.code, r.d][0]:
            newest[r.code, r.d] = (rank, r)
    expected = {}
    for (code, day), (_, r) in newest.items():
        valid = [v.product_sk for v in versions.get(code, []) if (v.effective_from or D.min) <= day < (v.effective_to or D.max)]
        if valid:
            expected[max(valid), day] = (str(r.salt_100g), r.nova_group)
    found = delivered_measures(deliveries, history).collect()
    assert {(r.product_sk, r.date_value): (str(r.salt_100g), r.nova_group) for r in found} == expected and expected
