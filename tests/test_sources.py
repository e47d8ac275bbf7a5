"""Readers and writers: tab-separated text, header fallbacks, table and report round trips."""

from __future__ import annotations

import json
import tempfile
from pathlib import Path

from shelfmart.plans.mart import MART_SCHEMAS
from shelfmart.plans.silver import bronze_feed
from shelfmart.sources.feed import read_tsv
from shelfmart.sources.sinks import read_back, write_json_report, write_table

TAB = "\t"

# Lines of a three-column export and the rows the reader gives for them.
TSV_LINES = [
    (f'1{TAB}"x{TAB}y"{TAB}3', [("1", f"x{TAB}y", "3")]),
    (f'2{TAB}"say ""hi"""{TAB}3', [("2", 'say "hi"', "3")]),
    (f'3{TAB}"open{TAB}3', [("3", f"open{TAB}3", None)]),
    (f"4{TAB}short", [("4", "short", None)]),
    (f"5{TAB}b{TAB}c{TAB}extra", [("5", "b", "c")]),
    (f'6{TAB}{TAB}""', [("6", None, None)]),
    ("", []),
    (f'7{TAB}"l1\nl2"{TAB}3', [("7", "l1", None), ('l2"', "3", None)]),
    (f'8{TAB}5" disc{TAB}3', [("8", '5" disc', "3")]),
    (f'9{TAB}"Bio" jus{TAB}3', [("9", '"Bio" jus', "3")]),
]


def test_tsv_lines(spark):
    folder = Path(tempfile.mkdtemp(prefix="tsv-"))
    body = "\n".join([f"a{TAB}b{TAB}c"] + [line for line, _ in TSV_LINES]) + "\n"
    (folder / "export.tsv").write_text(body, encoding="utf-8")
    df = read_tsv(spark, str(folder / "export.tsv"))
    assert df.columns == ["a", "b", "c"]
    assert all(f.dataType.simpleString() == "string" for f in df.schema.fields)
    got = sorted(tuple(r) for r in df.collect())
    want = sorted(row for _, rows in TSV_LINES for row in rows)
    assert got == want


def test_header_fallback_is_chosen_once(spark):
    # Made-up rows of an older export whose header has "countries" instead of "countries_tags".
    legacy = spark.createDataFrame(
        [(1, "001", "France, Belgique", "x"), (2, "002", "en:spain", None)],
        "source_row_id long, code string, countries string, image_ref string",
    )
    out = bronze_feed(legacy)
    assert "image_ref" not in out.columns
    rows = {r.code: r for r in out.collect()}
    assert rows["001"].countries_tags == "France, Belgique"
    assert rows["002"].product_name_fr is None and rows["002"].ecoscore_grade is None


def test_hyphenated_nutrient_header_is_read(spark):
    raw = spark.createDataFrame([(1, "001", "2.5")], "source_row_id long, code string, `saturated-fat_100g` string")
    assert bronze_feed(raw).first().saturated_fat_100g == 2.5


def test_table_round_trip_and_overwrite(spark):
    folder = tempfile.mkdtemp(prefix="tables-")
    rows = spark.createDataFrame([(1, "en:france"), (2, "en:spain")], "country_id long, country_code string")
    write_table(rows, f"{folder}/dim_country", MART_SCHEMAS["dim_country"])
    write_table(rows.limit(1), f"{folder}/dim_country", MART_SCHEMAS["dim_country"])
    back = read_back(spark, f"{folder}/dim_country")
    assert back.count() == 1
    assert [f.nullable for f in back.schema.fields] == [True, True]


def test_json_report_keeps_null(spark):
    folder = tempfile.mkdtemp(prefix="report-")
    report = spark.createDataFrame([("in.tsv", None)], "input_path string, avg_completeness_score double")
    write_json_report(report, f"{folder}/report")
    files = list(Path(folder, "report").glob("part-*.json"))
    assert len(files) == 1
    assert json.loads(files[0].read_text(encoding="utf-8")) == {"input_path": "in.tsv", "avg_completeness_score": None}


def test_plain_export_without_row_ids_builds_a_mart(spark, tables):
    import tempfile

    from shelfmart.plans.mart import build_mart
    from shelfmart.sources.feed import read_table, read_tsv

    folder = tempfile.mkdtemp(prefix="plain-export-")
    plain = read_table(spark, tables, "product_feed").drop("source_row_id")
    plain.write.option("header", True).option("sep", "\t").option("escape", '"').csv(f"{folder}/export")
    raw = read_tsv(spark, f"{folder}/export")
    one = build_mart(spark, raw, f"{folder}/one", f"{folder}/export").silver
    other = build_mart(spark, raw.repartition(7), f"{folder}/other", f"{folder}/export").silver
    assert one.count() > 0
    assert one.exceptAll(other).count() == 0 and other.exceptAll(one).count() == 0
