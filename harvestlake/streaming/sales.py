"""Daily spend kept current while daily sales files keep arriving."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlake.operators.sales import daily_spend
from harvestlake.sinks.fs import committed, subfolders
from harvestlake.sources.tables import schema_of

# CSV options of the daily sales files: header line, ISO timestamps with offset.
SALES_CSV_OPTIONS = {
    "header": "true",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_sales_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None,
                      options: dict | None = None) -> DataFrame:
    """Watch a folder (and its subfolders) for daily sales CSV files with a supplied schema.

    Files are taken oldest first by modification time.
    """
    reader = (
        spark.readStream.schema(schema_of("sales_export"))
        .options(**{**SALES_CSV_OPTIONS, **(options or {})})
        .option("multiLine", "true")
        .option("nullValue", "\u0000")  # only unquoted empty fields are null
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(folder)


def _committed(spark: SparkSession, folder: str) -> list[str]:
    """Attempt folders inside ``folder`` whose write finished."""
    return [n for n in subfolders(spark, folder) if committed(spark, f"{folder}/{n}")]


def write_complete_snapshots(out: str):
    """A foreachBatch function writing each trigger's complete result under ``out/epoch=<id>``.

    Each attempt writes its own ``attempt=<id>`` folder. A micro-batch
    replayed after a failure finds a committed attempt and writes nothing
    again; an attempt cut off half-way is simply never read.
    """
    def write(batch: DataFrame, epoch_id: int) -> None:
        epoch = f"{out}/epoch={epoch_id}"
        if _committed(batch.sparkSession, epoch):
            return
        batch.write.mode("errorifexists").parquet(f"{epoch}/attempt={uuid.uuid4().hex[:12]}")

    return write


def daily_spend_stream(sales: DataFrame, out: str | None, checkpoint: str, query_name: str = "daily_spend",
                       sink: str = "snapshots"):
    """Complete-mode daily spend per first name; every late row updates its day.

    There is no watermark: state holds one running sum per (name, day) and is
    never evicted, which is what keeps late rows counted. With the default
    ``snapshots`` sink the complete result of every trigger is written as one
    snapshot folder under ``out``; ``memory`` keeps it in a table named after
    the query and ``console`` prints it, both for small interactive runs.
    """
    result = daily_spend(sales)
    writer = (
        result.writeStream.outputMode("complete")
        .queryName(query_name)
        .option("checkpointLocation", checkpoint)
    )
    if sink == "snapshots":
        return writer.foreachBatch(write_complete_snapshots(out))
    return writer.format(sink)


def latest_snapshot(spark: SparkSession, out: str) -> DataFrame:
    """The most recent complete result written by :func:`daily_spend_stream`."""
    epochs = [int(n.split("=", 1)[1]) for n in _all_epochs(spark, out)]
    for epoch in sorted(epochs, reverse=True):
        attempts = _committed(spark, f"{out}/epoch={epoch}")
        if attempts:
            return spark.read.parquet(f"{out}/epoch={epoch}/{attempts[0]}")
    raise FileNotFoundError(f"no committed snapshot under {out}")


def _all_epochs(spark: SparkSession, out: str) -> list[str]:
    return [n for n in subfolders(spark, out) if n.startswith("epoch=")]


def daily_spend_watermarked(sales: DataFrame, out: str, checkpoint: str, delay: str = "1 day",
                            query_name: str = "daily_spend_watermarked"):
    """Append-mode daily spend with a watermark.

    A day is emitted once the watermark (latest event time seen minus
    ``delay``) passes its end; its state is then dropped. Rows older than the
    watermark are dropped, which bounds the state. Rows without an event time
    cannot be placed in a day and are dropped too.
    """
    days = (
        sales.withWatermark("order_date", delay)
        .groupBy("first_name", F.window("order_date", "1 day"))
        .agg(F.sum("order_subtotal").alias("spend"))
        .select(
            "first_name",
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "spend",
        )
    )
    return (
        days.writeStream.outputMode("append")
        .queryName(query_name)
        .format("parquet")
        .option("path", out)
        .option("checkpointLocation", checkpoint)
    )
