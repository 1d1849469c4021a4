"""Count tables that grow batch by batch and never count a batch twice.

A table is a folder with

* ``new/batch=<id>``: the counts of each batch, written again if it is replayed;
* ``totals-0`` and ``totals-1``: one row per key, each with a ``folded-0`` or
  ``folded-1`` beside it that lists the batches in it.

:func:`fold_counts` adds the batches that the current totals lack and writes the
sums over the older of the two.  The list is written last and makes the new
totals the current ones, so a fold that stops midway changes nothing.  Adding a
batch costs work in proportion to the batch; reading costs the totals and the
batches since the last fold.
"""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FOLDED = "version long, batch string"


def _current(spark: SparkSession, table_path: str) -> tuple[int, DataFrame]:
    """The version of the current totals, 0 if there are none, and the batches in them."""
    version, folded = 0, spark.createDataFrame([], FOLDED)
    for side in (0, 1):
        try:
            listed = spark.read.schema(FOLDED).parquet(f"{table_path}/folded-{side}")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        latest = listed.agg(F.max("version")).first()[0] or 0
        if latest > version:
            version, folded = latest, listed
    return version, folded


def _totals(spark: SparkSession, table_path: str, keys: Sequence[str]) -> tuple[DataFrame, int, DataFrame, list[str]]:
    """The sums over all batches; the version and the batches of the saved totals; the ids of later batches."""
    version, folded = _current(spark, table_path)
    new = spark.read.parquet(f"{table_path}/new")
    # Read as text, so that batches 7 and 007 stay apart.
    kinds = {name: "string" if name == "batch" else kind for name, kind in new.dtypes}
    new = spark.read.schema(", ".join(f"`{name}` {kind}" for name, kind in kinds.items())).parquet(f"{table_path}/new")
    later = sorted(row.batch for row in new.select("batch").distinct().join(folded, "batch", "left_anti").collect())
    rows = new.where(F.col("batch").isin(later)).select(*keys, "n")
    if version:
        saved = spark.read.parquet(f"{table_path}/totals-{version % 2}").select(*keys, "n")
        if not later:
            return saved, version, folded, later
        rows = saved.unionByName(rows)
    return rows.groupBy(*keys).agg(F.sum("n").cast("bigint").alias("n")), version, folded, later


def write_counts_batch(counts: DataFrame, table_path: str, batch_id: str) -> None:
    """Store one batch's counts, in place of any earlier attempt at the same batch.

    A batch that is in the totals already is not counted again.  ``batch_id`` is
    unique in the table, also among several streams that write to it.
    """
    counts.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/new/batch={quote(batch_id, safe='')}")


def read_counts(spark: SparkSession, table_path: str, keys: Sequence[str]) -> DataFrame:
    """``keys`` and ``n``: the counts of all batches so far."""
    return _totals(spark, table_path.rstrip("/"), keys)[0]


def fold_counts(spark: SparkSession, table_path: str, keys: Sequence[str]) -> None:
    """Add the batches that came since the last fold to the totals.

    Streams may write meanwhile, and their batches wait for the next fold.  Two folds
    of one table must not run at the same time.
    """
    table_path = table_path.rstrip("/")
    totals, version, folded, later = _totals(spark, table_path, keys)
    if not later:
        return
    side = (version + 1) % 2
    totals.write.mode("overwrite").parquet(f"{table_path}/totals-{side}")
    batches = folded.select("batch").unionByName(spark.createDataFrame([(batch,) for batch in later], "batch string"))
    listed = batches.select(F.lit(version + 1).cast("long").alias("version"), "batch")
    listed.coalesce(1).write.mode("overwrite").parquet(f"{table_path}/folded-{side}")
