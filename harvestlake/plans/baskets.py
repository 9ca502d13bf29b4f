"""Diet basket jobs: raw foods sorted into baskets and written per basket."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlake.operators import baskets
from harvestlake.session import run_dir
from harvestlake.sinks.files import write_basket_csv, write_table
from harvestlake.sources.tables import read_table

log = logging.getLogger(__name__)


def diet_baskets_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """All baskets from one scan of the foods table.

    Members are written once as a table, then as one CSV per basket (header,
    nulls as 'null'); member counts per basket are computed from the written
    table and logged.
    """
    out = run_dir(spark, "diet_baskets", out_dir)
    foods = read_table(spark, data_dir, "foods")
    terms = read_table(spark, data_dir, "basket_terms")
    write_table(baskets.basket_members(foods, terms), f"{out}/table")
    members = spark.read.parquet(f"{out}/table")
    write_basket_csv(members, f"{out}/csv")
    counts = members.groupBy("basket").agg(F.count(F.lit(1)).alias("members"))
    write_table(counts, f"{out}/counts")
    # One row per basket: the basket list is a small reference table.
    per_basket = {r["basket"]: r["members"] for r in spark.read.parquet(f"{out}/counts").collect()}
    log.info("diet baskets written to %s; members per basket: %s", out, per_basket)
    return members


def raw_foods_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Foods whose description holds 'RAW' (case-sensitive, anywhere), all columns."""
    return baskets.raw_foods(read_table(spark, data_dir, "foods"))


def basket_term_sets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each basket's normalised terms, plus the combined nutrition basket."""
    return baskets.basket_term_sets(read_table(spark, data_dir, "basket_terms"))


def basket_member_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw foods each basket holds, 0 for empty baskets."""
    return baskets.basket_member_counts(
        read_table(spark, data_dir, "foods"), read_table(spark, data_dir, "basket_terms")
    )
