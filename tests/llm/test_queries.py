"""The text jobs over whole tables against plain loops, and every pipeline stage on odd rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

import corpus_pipeline
from shelfmart.llm import jaccard, queries

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}

#: Made-up texts with numbers and addresses that only look like personal data.
ODD_TEXTS = [
    None,
    "",
    " \n\t",
    "mail a.b+c@ex-ample.co.uk, x@y or 4111 1111 1111 1111 and 4111-1111-1111-1112",
    "hosts 10.0.0.1 and 10.0.0.256 and 1.2.3.4.5; call +44 (20) 7946-0958 or +1 2",
    "Licensed CC-BY, under the GENERAL public License. All rights reserved. ccé by",
    "word " * 30_000,
]


def luhn(digits):
    doubled = [int(d) * (1 + place % 2) for place, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def plain_spans(text):
    tests = [
        ("email", EMAIL, lambda found: True),
        ("ip", IP, lambda found: all(int(part) <= 255 for part in found.split("."))),
        ("card", CARD, lambda found: 12 <= len(re.sub("[^0-9]", "", found)) <= 19 and luhn(re.sub("[^0-9]", "", found))),
        ("phone", PHONE, lambda found: 9 <= len(re.sub("[^0-9]", "", found)) <= 15),
    ]
    spans = [
        (m.start(), order, kind, m.end())
        for order, (kind, pattern, holds) in enumerate(tests)
        for m in pattern.finditer(text)
        if holds(m.group())
    ]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def ascii_lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text)


@pytest.fixture(scope="module")
def folder(spark, tables, tmp_path_factory):
    """The smallest tables with odd documents added, one of them twice."""
    path = str(tmp_path_factory.mktemp("tables"))
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    odd = [(10_000_000 + i, text, None, None, None) for i, text in enumerate(ODD_TEXTS)]
    added = spark.createDataFrame(odd, documents.select("doc_id", "text", "lang", "source", "n_chars").schema)
    documents.unionByName(added).write.parquet(f"{path}/documents.parquet")
    for name in ("labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").write.parquet(f"{path}/{name}.parquet")
    return path


@pytest.fixture(scope="module")
def texts(spark, folder):
    rows = queries.table(spark, folder, "documents").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def test_personal_data_equals_a_plain_search(spark, folder, texts):
    found = {r.doc_id: r for r in queries.personal_data_spans(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans, row = plain_spans(text), found[doc_id]
        kinds = Counter(kind for kind, _, _ in spans)
        assert (row.n_email, row.n_ip, row.n_card, row.n_phone) == tuple(kinds[k] for k in ("email", "ip", "card", "phone"))
        shown = ["{}:{}:{}".format(*span) for span in spans]
        assert row.base_sha256 == hashlib.sha256(",".join(shown).encode()).hexdigest()
        assert set(shown) <= set(row.spans.split(","))


def test_license_phrases_equal_a_plain_search(spark, folder, texts):
    found = {r.doc_id: r for r in queries.license_notices(spark, folder).collect()}
    assert found.keys() == texts.keys()
    for doc_id, text in texts.items():
        words, row = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)), found[doc_id]
        places = [(i, label) for i in range(len(words)) for p, label in PHRASES.items() if tuple(words[i : i + len(p)]) == p]
        starts = [i for i, _ in places] or [None]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(words), len(places), starts[0], starts[-1])
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert {label for _, label in places} <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_every_document_has_one_shard(spark, folder, texts):
    rows = queries.document_shards(spark, folder).collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    assert all((r.text_bytes or 0) == len(texts[r.doc_id].encode()) and r.shard in queries.SHARD_NAMES for r in rows)


def test_repeated_rows_link_like_one_document(spark):
    words = [f"w{i}" for i in range(300)]
    base = " ".join(words)
    apart = " ".join(words[:220] + [f"x{i}" for i in range(80)])  # far below the threshold, but over half is equal
    near = " ".join(words[:-1])
    rows = [(4, base), (4, base), (4, base), (7, apart), (7, apart), (9, near), (9, near), (None, base)]
    found = jaccard.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter((r.doc_id, r.component_id) for r in found) == {(4, 4): 3, (7, 7): 2, (9, 4): 2, (None, None): 1}


def test_every_stage_takes_odd_rows(spark, folder, texts):
    documents = queries.table(spark, folder, "documents")
    odd = documents.where("doc_id >= 10000000")
    benchmark = queries.table(spark, folder, "benchmark").where("text is not null").first().text
    # The long text comes last and has only one distinct shingle; rows repeat.
    docs = documents.where("doc_id < 10000000").unionByName(odd).unionByName(odd.where("doc_id = 10000003"))
    ids = {}
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, folder)
        if name != "tokens":
            assert kept.columns == docs.columns
        ids[name] = Counter(r.doc_id for r in kept.select("doc_id").collect())
        assert set(ids[name]) >= {10_000_000 + i for i in range(len(ODD_TEXTS))}
        assert ids[name][10_000_003] == 2
    assert sum(ids["personal data"].values()) == sum(ids["tokens"].values()) == docs.count()
    copied = spark.createDataFrame([(1, benchmark, None, None, None)], docs.select("doc_id", "text", "lang", "source", "n_chars").schema)
    stages = dict(corpus_pipeline.STAGES)
    assert stages["benchmark decontamination"](spark, copied, folder).count() == 0
    for stage in stages.values():
        assert stage(spark, docs.limit(0), folder).count() == 0
