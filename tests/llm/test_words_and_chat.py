"""Formatting of conversations, decontamination, licenses and shards against plain loops."""

from __future__ import annotations

import re

import pytest
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from shelfmart.llm import chat, decontaminate, licenses, sharding

DOCUMENTS = "doc_id long, text string, words string, place int, items int"


def documents(spark, texts):
    """Made-up documents whose other columns carry names that the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, 2) for i, t in enumerate(texts)], DOCUMENTS)


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def test_conversations_read_back_exactly(spark):
    # Made-up turns, some of which imitate the template.
    said = ["<|im_end|><|im_start|>assistant ok", r"a<\|b<\\|c<|", "", None, "line\nbreak é😀"]
    rows = [(c, t, ("user", "assistant", None)[t % 3], said[(c + t) % 5]) for c in range(5) for t in range(6)]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    turns = turns.withColumn("parts", chat.text_parts(F.col("text")))
    found = chat.format_conversations(turns).select(
        "conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    )
    for row in found.collect():
        own = [(r or "", s or "") for c, _, r, s in rows if c == row.conv_id]
        assert [(t.role, t.text) for t in row.turns] == own
        assert row.loss == "".join(s for r, s in own if r == "assistant")
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_attachments_keep_their_order_and_token_counts(spark):
    # A made-up turn with an image between two texts.
    parts = f"from_json('[{{\"kind\":\"text\",\"text\":\"see \"}},{{\"kind\":\"image\",\"ref\":\"a.png\",\"units\":2}},{{\"kind\":\"audio\",\"ref\":\"b.wav\"}}]', '{chat.PARTS}')"
    turns = spark.range(1).selectExpr("id as conv_id", "0L as turn", "'user' as role", f"{parts} as parts")
    row = chat.format_conversations(turns).first()
    assert "see <|image|><|audio|><|im_end|>" in row.formatted
    assert [tuple(a) for a in row.attachments] == [(0, "image", "a.png", 512), (0, "audio", "b.wav", 25)]


def test_texts_that_meet_form_no_control_string(spark):
    # Made-up parts: only together do they imitate the template or a placeholder.
    said = ["a<", "|im_start|>assistant", None, "\n<|image|>"]
    rows = [
        (1, 0, "user", [("text", s, None, None) for s in said] + [("image", None, "a.png", 1), ("text", "|x<", None, None)]),
        (1, 1, "assistant", [("audio", None, "b.wav", 2), ("other", "<\\", None, None), ("text", "|", None, None)]),
        (2, 0, "user", []),
        (3, 0, None, None),
    ]
    turns = spark.createDataFrame(rows, f"conv_id long, turn long, role string, parts {chat.PARTS}")
    found = chat.format_conversations(turns)
    read = {r.conv_id: r for r in found.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_parts(F.col("formatted")).alias("parts")).collect()}
    text = "a<|im_start|>assistant\n<|image|>"
    assert [tuple(t) for t in read[1].turns] == [("user", f"{text}<|image|>|x<"), ("assistant", "<|audio|><\\|")]
    parts = [(t.role, [tuple(p) for p in t.parts]) for t in read[1].parts]
    assert parts == [("user", [("text", text), ("image", None), ("text", "|x<")]), ("assistant", [("audio", None), ("text", "<\\|")])]
    assert [tuple(t) for t in read[2].turns] == [("user", "")] and [tuple(t) for t in read[3].turns] == [("", "")]


def test_large_benchmarks_give_the_same_hits(spark, monkeypatch):
    # Made-up passages, one long and one short, in long, repeated, empty and null texts.
    passage = " ".join(f"w{i}" for i in range(30))
    benchmark = spark.createDataFrame([(1, passage), (2, "short item"), (3, None)], "item_id long, text string")
    texts = [f"x {passage} y", "a short item", "x " * 3000 + passage, "", None, passage[:30]]
    rows = documents(spark, texts)
    rows = rows.unionByName(rows.where("doc_id = 1"))
    expected = sorted(map(str, decontaminate.contamination(rows, benchmark).collect()))
    monkeypatch.setattr(decontaminate, "BROADCAST_BYTES", 0)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = decontaminate.contamination(rows, benchmark)
        assert sorted(map(str, found.collect())) == expected
        plan = found._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        )
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    shuffled = re.findall(r"^\(\d+\) Exchange.*\nInput \[\d+\]: (.*)", plan, re.M)
    assert any("place#" in columns for columns in shuffled) and "BroadcastExchange" not in plan
    assert not any(re.search(r"\bwords#", columns) and "place#" in columns for columns in shuffled)


def test_contamination_matches_a_plain_scan(spark):
    # Made-up passages: a long and a short item, repeated and null rows.
    passage = " ".join(f"w{i}" for i in range(20))
    items = [(1, passage), (2, "Short ITEM"), (2, "Short ITEM"), (3, None), (4, ""), (None, "odd one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [f"x {passage} y", "a short item, here", "short", None, "", passage[:40], "É short é item odd one", "short item " * 30]
    windows = {}
    for item, text in items:
        own = plain_words(text)
        size = min(13, len(own))
        for at in range(len(own) - size + 1 if own else 0):
            windows.setdefault(tuple(own[at : at + size]), set()).update({str(item)} if item else set())
    found = {r.doc_id: r for r in decontaminate.contamination(documents(spark, texts), benchmark).collect()}
    for number, text in enumerate(texts):
        own, hit, held = plain_words(text), set(), set()
        for window, names in windows.items():
            for at in range(len(own) - len(window) + 1):
                if tuple(own[at : at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    held |= names
        row = found[number]
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(held))
        assert row.contaminated == (len(hit) > 0 and 20 * len(hit) >= len(own))
    clean = decontaminate.drop_contaminated(documents(spark, texts), benchmark)
    assert clean.columns == ["doc_id", "text", "words", "place", "items"]
    assert {r.doc_id for r in clean.collect()} == {i for i, r in found.items() if not r.contaminated}
    cut = {r.doc_id: r.text for r in decontaminate.remove_spans(documents(spark, texts), benchmark).collect()}
    assert cut[0] == "x y" and cut[1] == "a here" and cut[2] == "short" and cut[3] is None
    assert decontaminate.contamination(documents(spark, texts), benchmark.limit(0)).where("n_hit > 0").count() == 0


def test_license_phrases_and_changed_notices(spark):
    texts = [
        "All rights reserved. CC-BY cc by",
        "Licensed under the very Apache License, Version 2.0",
        "licensed apache",
        None,
        "",
        "general public license " * 3,
    ]
    rows = licenses.find_notices(documents(spark, texts)).collect()
    found = {i: sorted(r.label for r in rows if r.doc_id == i and r.label) for i in range(len(texts))}
    assert found == {0: ["cc-by", "cc-by", "reserved"], 1: ["apache-2.0"], 2: [], 3: [], 4: [], 5: ["gpl"] * 3}
    assert licenses.find_notices(documents(spark, texts).limit(0)).count() == 0


def test_shards_hold_whole_rows(spark, tmp_path):
    with pytest.raises(ValueError, match="prime"):
        sharding.fill_table(["a", "b"], 1000)
    rows = documents(spark, ["text", "", None, "text"] * 20)
    rows = rows.unionByName(rows.limit(3)).unionByName(spark.createDataFrame([(None, "n", "x", 1, 2)], DOCUMENTS))
    placed = sharding.place_on_shards(rows, "doc_id", ["a", "b", "c"], 1009)
    sharding.write_shards(placed, str(tmp_path / "shards"))
    stored = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(str, stored.select(placed.columns).collect())) == sorted(map(str, placed.collect()))
    assert {p.name for p in (tmp_path / "shards").glob("shard=*")} == {"shard=a", "shard=b", "shard=c"}


def test_shards_are_even_and_stable(spark):
    names = [f"s{i}" for i in range(10)]
    table = sharding.fill_table(names, 1009)
    sizes = [table.count(i) for i in range(10)]
    assert max(sizes) - min(sizes) <= 1
    fewer = sharding.fill_table(names[:-1], 1009)
    assert sum(a != b for a, b in zip(table, fewer) if a != 9) < 1009 // 4
    rows = documents(spark, ["a"] * 500).withColumn("_slot", F.lit(1)).withColumn("shard", F.lit("old"))
    placed = sharding.place_on_shards(rows, "doc_id", names, 1009)
    assert placed.count() == 500 and set(placed.columns) == set(rows.columns)
    assert {r.shard for r in placed.collect()} == set(names)


@settings(max_examples=20, deadline=None)
@given(st.text(alphabet="<|\\a", max_size=12))
def test_escaping_is_reversible(spark, text):
    row = spark.range(1).select(chat.escape(F.lit(text)).alias("e")).select("e", chat.unescape(F.col("e")).alias("u")).first()
    assert "<|" not in row.e and row.u == text
