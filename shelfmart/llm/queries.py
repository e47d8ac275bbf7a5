"""Jobs over a folder of Parquet tables: each applies one operator to its whole table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from shelfmart.llm import chat, decontaminate, embedding_dedup, filter_audit, jaccard, licenses, personal_data
from shelfmart.llm import prefix_trie, quality_rules, repeats, sharding, toxicity
from shelfmart.llm.bpe import Tokenizer
from shelfmart.session import job_output

#: File of the vocabulary folder that holds the ranks.
RANK_FILE = "byte_bpe_50k.tiktoken"
#: Documents with this score or more count as toxic.
TOXIC_SCORE = 0.3


def table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables.rstrip('/')}/{name}.parquet")


def default_tokenizer(spark: SparkSession) -> Tokenizer:
    """The tokenizer whose rank file lies in the folder that TOKENIZER_DIR names."""
    return Tokenizer(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of ids and bytes."""
    tokens = default_tokenizer(spark).round_trip(F.col("text"))
    return (
        table(spark, tables, "documents")
        .select("doc_id", tokens.alias("tokens"))
        .select(
            "doc_id",
            (F.octet_length("tokens.ids") / 4).cast("long").alias("n_tokens"),
            F.sha2("tokens.ids", 256).alias("ids_sha256"),
            F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
        )
    )


def is_held_out(doc_id: str = "doc_id"):
    """Whether a row is kept from training, to measure the model on it."""
    return F.crc32(F.col(doc_id).cast("string")) % 4 == 2


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learnt from the labels of the rows that are not held out."""
    documents = table(spark, tables, "documents")
    labels = table(spark, tables, "labels").where(~is_held_out())
    model = toxicity.train(documents, labels)
    scored = documents.select(
        "doc_id", toxicity.score(F.col("text"), model, TOXIC_SCORE).alias("toxicity")
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("toxicity.score").alias("score"),
        (F.col("toxicity.score") >= TOXIC_SCORE).cast("int").alias("predicted"),
        F.size("toxicity.offending").cast("long").alias("n_offending"),
    )


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted and read back: digests of its turns and of the text under loss."""
    turns = conversations.select("conv_id", "turn", "role", chat.text_parts(F.col("text")).alias("parts"))
    formatted = chat.format_conversations(turns).select(
        "conv_id",
        chat.read_turns(F.col("formatted")).alias("turns"),
        chat.loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )


def contaminated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark passages in every document, and which documents are contaminated."""
    found = decontaminate.contamination(
        table(spark, tables, "documents"), table(spark, tables, "benchmark")
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        "contaminated",
    )


#: Shards that the placement job deals documents to.
SHARD_NAMES = [f"shard-{number:04}" for number in range(256)]


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Whole documents written to their shards; read back, the shard and text size of each."""
    placed = sharding.place_on_shards(table(spark, tables, "documents"), "doc_id", SHARD_NAMES)
    path = job_output(spark, tables, "document_shards", uuid.uuid4().hex)
    sharding.write_shards(placed, path)
    stored = spark.read.schema(placed.schema).parquet(path)
    return stored.select("doc_id", "shard", F.octet_length("text").cast("long").alias("text_bytes"))


def license_notices(spark: SparkSession, tables: str) -> DataFrame:
    """License phrases and notices of every document.

    ``n_base`` counts the places of exact phrases, ``first_word`` and ``last_word`` are the
    smallest and largest of their starts; ``labels`` also holds those of longer notices, and
    ``score`` is the best share of a template found.
    """
    found = licenses.find_notices(table(spark, tables, "documents"))
    start = F.when(F.col("exact"), F.col("start").cast("long"))
    return found.groupBy("doc_id").agg(
        F.sum(F.when(F.col("label").isNull(), F.col("n_words"))).alias("n_words"),
        F.count(start).alias("n_base"),
        F.min(start).alias("first_word"),
        F.max(start).alias("last_word"),
        F.array_join(F.array_sort(F.collect_set(F.when(F.col("exact"), F.col("label")))), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.collect_set("label")), ",").alias("labels"),
        F.coalesce(F.max("share"), F.lit(0.0)).alias("score"),
    )


def personal_data_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Personal data of every document: counts and spans by the strict rules, and all spans."""
    found = personal_data.find_personal_data(table(spark, tables, "documents"))
    shown = F.concat_ws(":", "kind", "start", "end")
    span = F.when(F.col("kind").isNotNull(), F.struct("start", "order", "end", shown.alias("shown")))

    def listed(spans: Column) -> Column:
        ordered = F.array_sort(F.collect_list(spans))
        return F.array_join(F.transform(ordered, lambda s: s["shown"]), ",")

    base = F.col("base")
    return found.groupBy("doc_id").agg(
        *[F.count_if(base & (F.col("kind") == kind)).alias(f"n_{kind}") for kind in personal_data.BASE_KINDS],
        F.sha2(listed(F.when(base, span)), 256).alias("base_sha256"),
        listed(span).alias("spans"),
    )


def embedding_links(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate links of every embedding; the smallest id of a component is kept."""
    found = embedding_dedup.near_duplicates(table(spark, tables, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Every document without the passages of 50 words or more that an earlier document holds."""
    found = repeats.remove_repeats(table(spark, tables, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents whose sets of three-word shingles have a similarity of 0.9 or more."""
    return jaccard.near_duplicates(table(spark, tables, "documents"), n=3, percent=90)


def quality_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Which documents are kept by fixed rules and by thresholds of their language and source."""
    return quality_rules.judge(table(spark, tables, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("reasons", ",").alias("reasons"),
    )


def filter_orders(spark: SparkSession, tables: str) -> DataFrame:
    """What five quality filters remove from each source, step by step in all 120 orders."""
    survivors = filter_audit.subset_survivors(table(spark, tables, "documents"), table(spark, tables, "labels"))
    return filter_audit.order_report(survivors)


def prefix_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every shared beginning of conversations, with a digest of the conversations that are it."""
    trie = prefix_trie.prefix_trie(turns, conversations)
    return trie.nodes.join(prefix_trie.member_digests(trie.ends), "node", "left").select(
        "conv_id",
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        F.col("saved").alias("saved_tokens"),
        F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
