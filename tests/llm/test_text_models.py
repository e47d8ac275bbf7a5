"""The tokenizer, toxicity and personal data operators."""

from __future__ import annotations

import os
import re

import numpy as np
import tiktoken
from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from shelfmart.llm import bpe, personal_data, toxicity
from shelfmart.llm.queries import RANK_FILE

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)
with open(RANKS, "rb") as file:
    TABLE = bpe.parse_ranks(file.read())
MINE = bpe.BytePairEncoder(TABLE)
OTHER = tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=TABLE, special_tokens={})


@settings(max_examples=500, deadline=None)
@given(st.text(max_size=60) | st.text(alphabet="the ring'sé²½ſ\n\t_1", max_size=80))
def test_encoding_equals_the_merges(text):
    text = text.encode("utf-8", "replace").decode()
    packed = MINE.encode(text)
    assert np.frombuffer(packed, "<u4").tolist() == OTHER.encode_ordinary(text)
    assert MINE.decode(packed) == text.encode()


def test_tokenizer_columns(spark):
    rows = spark.createDataFrame([("a " * 5000,), ("x" * 20_000,), (None,), ("",)], "text string")
    tokens = bpe.Tokenizer(spark, RANKS)
    both = rows.select("text", tokens.encode(F.col("text")).alias("ids"), tokens.round_trip(F.col("text")).alias("r"))
    for row in both.select("*", tokens.decode(F.col("ids")).alias("back")).collect():
        assert bytes(row.back) == bytes(row.r.decoded) == (row.text or "").encode()
        assert row.ids == row.r.ids
    assert rows.limit(0).select(tokens.encode(F.col("text"))).count() == 0


def test_toxicity_finds_documents_and_sentences(spark):
    # Made-up labels: documents with the word "grumble" count as toxic.
    texts = ["A calm day. " * (i % 7 + 1) + ("You grumbler! " if i % 4 == 0 else "") + f"Word{i}." for i in range(400)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(0, None)], "doc_id long, toxic int")
    model = toxicity.train(documents, labels)
    found = documents.select("doc_id", "text", toxicity.score(F.col("text"), model).alias("t")).where("doc_id >= 300")
    for row in found.collect():
        assert (row.t.score >= 0.3) == (row.doc_id % 4 == 0)
        assert all("grumbler" in row.text[s.start : s.end] for s in row.t.offending)
        assert len(row.t.offending) == (row.doc_id % 4 == 0)
    odd = spark.createDataFrame([(None,), ("",)], "text string").select(toxicity.score(F.col("text"), model)["score"])
    assert {r[0] for r in odd.collect()} == {0.0}
    assert toxicity.train(documents, labels.limit(0)).weights == {}
    # Length alone is no evidence; one bad sentence still counts in a long text.
    calm = "".join(f"A calm day number {i}. " for i in range(20_000))
    long = spark.createDataFrame([(0, calm), (1, calm + "You grumbler!")], "doc_id long, text string")
    scores = {r[0]: r[1] for r in long.select("doc_id", toxicity.score(F.col("text"), model)["score"]).collect()}
    assert scores[0] == 0 and scores[1] >= 0.3


def test_personal_data_spans_and_masks(spark):
    # Made-up addresses and numbers; 4111111111111111 is a well-known test number.
    texts = [
        "é mail me@x.org, or +1 (555) 010-9999. Host 10.0.0.1 not 300.1.1.1",
        "pay 4111 1111 1111 1111 now, not 4111 1111 1111 1112",
        'token = "0123456789abcdef0123456789abcdef01234567"',
        None,
        "",
        "a@b.com_x@c.org 1.2.3.4.5.6.7.8",
        "1" * 20_000 + "@",
    ]
    rows = [(i % 7, t, "extra") for i, t in enumerate(texts * 20)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, kind string")
    spans = {(r.doc_id, r.kind, r.start, r.end) for r in personal_data.find_personal_data(documents).collect() if r.kind}
    said = sorted((i, kind, texts[i][start:end]) for i, kind, start, end in spans)
    assert said == [
        (0, "email", "me@x.org"),
        (0, "ip", "10.0.0.1"),
        (0, "phone", "+1 (555) 010-9999"),
        (1, "card", "4111 1111 1111 1111"),
        (2, "secret", re.search("[0-9a-f]{40}", texts[2])[0]),
        (5, "email", "_x@c.org"),
        (5, "email", "a@b.com"),
        (5, "ip", "1.2.3.4"),
        (5, "ip", "5.6.7.8"),
    ]
    model = personal_data.train(personal_data.find_candidates(documents))
    masked = {r.doc_id: r.text for r in personal_data.mask(documents, model).collect()}
    assert masked[0] == "é mail [EMAIL], or [PHONE]. Host [IP] not 300.1.1.1"
    assert masked[1] == "pay [CARD] now, not 4111 1111 1111 1112"
    assert masked[2] == 'token = "[SECRET]"' and masked[3] is None and masked[6] == texts[6]
    assert personal_data.find_personal_data(documents.limit(0)).count() == 0
