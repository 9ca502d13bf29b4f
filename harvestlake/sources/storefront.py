"""The web store's order export: 46 text columns, read without type inference."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlake.sources.tables import STOREFRONT_COLUMNS, conform, schema_of


def read_storefront_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read the export as CSV with a header, every column as text.

    Values keep their white space and leading zeros; quoted comments may hold
    commas, quotes and line breaks (``multiLine``). Unquoted empty fields are
    null, quoted ones are empty texts.
    """
    return (
        spark.read.schema(schema_of("storefront_export"))
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("lineSep", "\n")
        .option("nullValue", "\u0000")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("enforceSchema", False)
        .csv(path)
    )


def storefront_columns(export: DataFrame) -> DataFrame:
    """The 46 named columns, as text, in export order."""
    return conform(export.select(*[F.col(c).cast("string").alias(c) for c in STOREFRONT_COLUMNS]), "storefront_export")
