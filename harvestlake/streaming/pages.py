"""Price records extracted continuously as saved pages arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from harvestlake.operators.prices import market_prices
from harvestlake.sources.tables import schema_of


def read_pages_stream(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Watch a folder (and subfolders) for saved-page Parquet files, oldest first."""
    reader = (
        spark.readStream.schema(schema_of("price_pages"))
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.parquet")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def market_prices_stream(pages: DataFrame, store: str, checkpoint: str,
                         query_name: str = "market_prices_stream"):
    """Append each arriving page's price records to a Parquet store.

    Extraction is stateless. The file sink commits each micro-batch in its
    metadata log together with the checkpoint, so after a restart every
    page's records are written exactly once.
    """
    return (
        market_prices(pages).writeStream.outputMode("append")
        .queryName(query_name)
        .format("parquet")
        .option("path", store)
        .option("checkpointLocation", checkpoint)
    )
