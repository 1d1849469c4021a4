"""The operators of this package applied to the tables of a dataset folder."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelens.llm import chat_format, language_model
from quotelens.llm.centroid_clusters import cluster_vectors
from quotelens.llm.decontamination import contamination
from quotelens.llm.mixing import mix_sources
from quotelens.llm.near_duplicates import near_duplicates
from quotelens.llm.neighbour_graph import nearest_neighbours
from quotelens.llm.phrases import collocations
from quotelens.llm.repeated_passages import without_repeated_passages
from quotelens.llm.secret_scan import BASE_RULES, secret_spans
from quotelens.llm.toxicity import toxicity_score, train
from quotelens.llm.url_rules import Rule, judge_pages
from quotelens.llm.vector_duplicates import vector_duplicates
from quotelens.plans.tables import table


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document, learnt from two thirds of the labelled ones.

    ``held_out`` marks documents whose labels are never learnt from, so that
    the scores can be held against them.
    """
    remainder = F.crc32(F.col("doc_id").cast("string")) % 3
    documents = table(spark, base_dir, "documents").select(
        "doc_id", "text", F.coalesce(remainder == 1, F.lit(False)).alias("held_out")
    )
    labels = table(spark, base_dir, "labels").select("doc_id", "toxic")
    model = train(documents.where("NOT held_out"), labels)
    scored = documents.select("doc_id", "held_out", toxicity_score(model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document, at a shingle similarity of 0.85 or more."""
    found = near_duplicates(table(spark, base_dir, "documents").select("doc_id", "text"), percent=85)
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """How likely every document is under a model of six sevenths of them, its plain word score beside it."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 7 == 2, F.lit(False))
    documents = table(spark, base_dir, "documents").select("doc_id", "text")
    learnt = language_model.train(documents.where(~held_out))
    return language_model.score(documents, *learnt).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(learnt[0].train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document less its repeated passages, with a digest of the words left."""
    kept = without_repeated_passages(table(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_with_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every document holds credentials: how many of each basic kind, and all spans."""
    found = table(spark, base_dir, "documents").select("doc_id", secret_spans(F.col("text")).alias("found"))
    base = [rule.kind for rule in BASE_RULES]

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id",
        *map(number, base),
        F.sha2(listed(F.filter("found", lambda s: s["kind"].isin(base))), 256).alias("base_sha256"),
        listed(F.col("found")).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is text of the benchmark, and of which items."""
    found = contamination(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
    items = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(items, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in a mix that gives small sources more weight than their size."""
    return mix_sources(table(spark, base_dir, "documents").select("doc_id", "source"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each page may be used, by host and path rules shared among its aliases."""
    rules = [
        Rule("block", "net", "/"),
        Rule("allow", "example.net", "/en/"),
        Rule("block", "example.com", "/de/"),
        Rule("allow", "org", "/fr/"),
    ]
    return judge_pages(table(spark, base_dir, "pages"), rules)


def vector_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every vector, at a cosine of 0.93 or more within its label."""
    found = vector_duplicates(table(spark, base_dir, "embeddings"), cosine=0.93)
    return found.select("vec_id", "n_links", "component_id", "kept")


def vector_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cluster of every vector among forty, after five rounds, with a digest of its centroid."""
    found = cluster_vectors(table(spark, base_dir, "embeddings"), k=40, rounds=5)
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ","), 256)
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", digest.alias("centroid_sha256"))


def collocated_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words in each language of the documents."""
    return collocations(table(spark, base_dir, "documents"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty nearest other vectors of every twentieth one."""
    vectors = table(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0), k=20)


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Formats whole conversations and reads them back: digests of all turns and of what is learnt.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.
    """
    fields = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                turns = chat_format.read_turns(row["formatted"])
                learnt = "".join(chat_format.unescaped(row["formatted"][s["start"] : s["end"]]) for s in row["mask"])
                said = "".join(f"{role}\n{text}\n" for role, text in turns)
                digests = [hashlib.sha256(part.encode()).hexdigest() for part in (said, learnt)]
                rows.append((row["tree"], len(turns), digests[0], len(learnt), digests[1], len(row["formatted"])))
            names = ["conv_id", *(field.split()[0] for field in fields.split(", "))]
            types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
            columns = zip(*rows, strict=True) if rows else [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    formatted = chat_format.format_conversations(chat_format.as_threads(conversations))
    return formatted.mapInArrow(read, f"conv_id long, {fields}")
