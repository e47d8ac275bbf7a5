"""From raw documents to token ids: five stages, each on all that the stage before it kept.

Every stage takes (spark, docs, tables): ``docs`` with the columns of the documents table, and
the folder that holds the other tables. All stages but the last return the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from shelfmart.llm import decontaminate, jaccard, personal_data, toxicity
from shelfmart.llm.queries import TOXIC_SCORE, default_tokenizer, table
from shelfmart.session import materialize_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents whose toxicity, learnt from the labels table, stays below the threshold."""
    model = toxicity.train(docs, table(spark, tables, "labels"))
    return docs.where(toxicity.score(F.col("text"), model, TOXIC_SCORE)["score"] < TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.

    Groups link documents whose sets of five-word shingles have a similarity of 0.8 or more.
    """
    found = jaccard.near_duplicates(docs.select("doc_id", "text"))
    others = found.where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that are not contaminated by passages of the benchmark table."""
    return decontaminate.drop_contaminated(docs, table(spark, tables, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with personal data replaced by its kind in brackets."""
    classifier = personal_data.train(personal_data.find_candidates(docs))
    return personal_data.mask(docs, classifier).withColumn("n_chars", F.length("text").cast("long"))


def tokenize(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, packed as little-endian unsigned 32-bit integers."""
    ids = default_tokenizer(spark).encode(F.col("text"))
    return docs.select("doc_id", "lang", "source", ids.alias("token_ids")).withColumn(
        "n_tokens", (F.octet_length("token_ids") / 4).cast("long")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("personal data", mask_personal_data),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; each result is written before the next stage reads it."""
    docs = table(spark, tables, "documents")
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, tables))
    return docs
