"""Order messages picked continuously as new mail arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestlake.operators.mail import ORDER_MARKER, order_rows
from harvestlake.sources.tables import schema_of


def read_mail_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch a folder (and subfolders) for exported mail Parquet files, oldest first."""
    reader = (
        spark.readStream.schema(schema_of("mail_messages"))
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def order_mail_stream(messages: DataFrame, store: str, checkpoint: str, marker: str = ORDER_MARKER,
                      query_name: str = "order_mail_stream"):
    """Append each arriving order message with its record; resumes from the checkpoint."""
    return (
        order_rows(messages, marker).writeStream.outputMode("append")
        .queryName(query_name)
        .format("parquet")
        .option("path", store)
        .option("checkpointLocation", checkpoint)
    )
