"""From raw documents to a training mix, one stage after the other.

Each stage takes all documents that the one before it kept and returns the same
columns; the last adds each document's place in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quotelens.llm.decontamination import without_contaminated
from quotelens.llm.mixing import mix_sources
from quotelens.llm.near_duplicates import near_duplicates
from quotelens.llm.secret_scan import redacted
from quotelens.llm.toxicity import toxicity_score, train
from quotelens.plans.tables import table
from quotelens.session import shared_folder

TOXIC_SCORE = 0.7


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a toxicity score below 0.7, learnt from the labelled ones among them."""
    labels = table(spark, sf_dir, "labels").select("doc_id", "toxic")
    model = train(docs, labels)
    return docs.where(toxicity_score(model, F.col("text")) < TOXIC_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest ``doc_id``.

    Documents are linked at a shingle similarity of 0.8 or more.
    """
    kept = near_duplicates(docs, percent=80).where("kept").select("doc_id", "text_key").distinct()
    kept = kept.withColumnsRenamed({"doc_id": "_kept_id", "text_key": "_kept_key"})
    text_key = F.xxhash64(F.coalesce("text", F.lit("")))
    found = docs.join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (text_key == F.col("_kept_key")))
    # Rows that repeat a document in full are one document.
    same = Window.partitionBy("_kept_id", "_kept_key").orderBy("_kept_key")
    return found.withColumn("_copy", F.row_number().over(same)).where("_copy = 1").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without any ten-word passage of the benchmark."""
    return without_contaminated(docs, table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials in their texts replaced by a mark."""
    clean = docs.withColumn("text", redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their place in a mix that favours small sources."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark text", drop_benchmark_text),
    ("secrets", redact_secrets),
    ("source mix", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a dataset folder.

    What a stage keeps is written to the session's shared checkpoint folder and read
    again, so no stage is computed twice and a lost executor costs one stage at most.
    """
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        folder = shared_folder(spark, "corpus-stage")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return STAGES[-1][1](spark, docs, sf_dir)
