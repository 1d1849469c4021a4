"""A lasting table of quotes fed by streams, each record once however often it is delivered.

The store is a folder with two tables, ``quotes`` and ``quarantine``, both partitioned by day of
capture and by the batch that brought the rows.  A batch that is replayed after a
failure replaces its own partitions, so nothing is stored twice.  Copies of a
record have the same time of capture: a batch is compared only with what is stored for
its own days, however far apart copies arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quotelens.functions.text import has_two_utf16_units
from quotelens.functions.time import utc_date

COLUMNS = ("record_id", "day", "name", "text", "feed", "lang", "captured_at", "loaded_at")
_PARTS = ("day", "batch")


def _stored(spark: SparkSession, table: str, schema: str) -> DataFrame:
    """The table's rows; none before the first batch."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)


def _schema(rows: DataFrame) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes)


def store_batch(batch: DataFrame, store: str, batch_id: str) -> None:
    """Add the records of a batch that the store lacks, the invalid ones to its quarantine with a ``reason``.

    A record is valid if its name has two or more UTF-16 units.  Of copies within the
    batch the one loaded first stays.  Run one batch of a store at a time.
    """
    spark = batch.sparkSession
    reason = F.when(F.col("name").isNull(), "no_name").when(~has_two_utf16_units("name"), "short_name")
    rows = batch.withColumn("day", utc_date("captured_at")).select(*COLUMNS, reason.alias("reason"), F.lit(batch_id).alias("batch"))
    days = [row.day for row in rows.select("day").distinct().collect()]
    others = [name for name in rows.columns if name not in ("record_id", "day", "loaded_at", "batch")]
    first = F.min_by(F.struct(*others, "loaded_at"), F.struct("loaded_at", *(F.col(name).cast("string") for name in others))).alias("first")
    once = rows.groupBy("record_id", "day", "batch").agg(first).select("record_id", "day", "batch", "first.*")
    for table, part in (("quotes", once.where("reason IS NULL").drop("reason")), ("quarantine", once.where("reason IS NOT NULL"))):
        # A replayed batch does not meet its own earlier rows.
        stored = _stored(spark, f"{store}/{table}", _schema(part)).where(F.col("day").isin(days) & (F.col("batch") != batch_id))
        new = part.join(stored.select("record_id", "day"), ["record_id", "day"], "left_anti")
        new.repartition(*_PARTS).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*_PARTS).parquet(
            f"{store}/{table}"
        )


def load_quotes(records: DataFrame, store: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Start a stream that loads ``records`` into the store; its progress lies in ``checkpoint``."""
    store = store.rstrip("/")

    def sink(batch: DataFrame, batch_id: int) -> None:
        # The query's id is kept in its checkpoint; another stream has another one.
        stream = batch.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
        store_batch(batch, store, f"{stream}-{batch_id}")

    writer = records.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_quotes(spark: SparkSession, store: str, quarantine: bool = False) -> DataFrame:
    """The stored quotes, or the records in quarantine with their ``reason``."""
    columns = "record_id long, day date, name string, text string, feed string, lang string, captured_at timestamp, loaded_at timestamp"
    table, more = ("quarantine", ", reason string") if quarantine else ("quotes", "")
    stored = _stored(spark, f"{store.rstrip('/')}/{table}", f"{columns}{more}, batch string")
    return stored.select(*COLUMNS, *(["reason"] if quarantine else []))
