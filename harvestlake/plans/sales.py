"""Daily spend and sales-feature jobs over the sales feed."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlake.operators import clustering, preview, sales
from harvestlake.session import checkpoint_root, new_work_dir
from harvestlake.sinks.stores import commit_parts, read_parts
from harvestlake.sources.tables import read_table

log = logging.getLogger(__name__)

SALES_VIEW = "sales"


def _sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sales_export")


def daily_spend_job(spark: SparkSession, data_dir: str, view_name: str = SALES_VIEW, offset_minutes: int = 0) -> DataFrame:
    """Spend per first name and UTC day, or local day (see :func:`sales.daily_spend`).

    The feed is registered as a session view and a global view (in
    ``global_temp``) so other sessions and SQL users can query it.
    """
    feed = _sales(spark, data_dir)
    feed.createOrReplaceTempView(view_name)
    feed.createOrReplaceGlobalTempView(view_name)
    return sales.daily_spend(spark.table(view_name), offset_minutes=offset_minutes)


def daily_spend_by_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spend and sales rows per customer id and UTC day."""
    return sales.daily_spend(_sales(spark, data_dir), keys=("customer_id",), with_count=True)


def daily_distinct_buyers_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct customers per UTC day, with exact row counts."""
    return sales.daily_distinct_buyers_approx(_sales(spark, data_dir))


def weekday_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekdays with their row counts and frequency index."""
    return sales.weekday_index(_sales(spark, data_dir))


def sales_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clustering features per sales row: unit price, quantity, one-hot weekday."""
    return clustering.sales_features(_sales(spark, data_dir))


def train_test_split_job(spark: SparkSession, data_dir: str, weights=(0.8, 0.2), seed: int = 42) -> DataFrame:
    """Seeded, repeatable training/test assignment of the feature rows."""
    features = clustering.sales_features(_sales(spark, data_dir))
    split = clustering.train_test_split(features, weights, seed, hash_cols=["sale_id", "features"])
    return split.select("sale_id", "is_train")


def order_clustering_job(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 1) -> DataFrame:
    """k-means on the training share; returns the scored test rows.

    Features are checkpointed once and reused for fitting and scoring. The
    centres and the test cost (sum of squared distances) are logged.
    """
    checkpoint_root(spark)
    features = clustering.sales_features(_sales(spark, data_dir)).checkpoint(eager=True)
    result = clustering.order_clustering(features, k=k, seed=seed)
    scored = result.scored.checkpoint(eager=True)
    cost = scored.agg(F.sum("sq_distance")).first()[0]
    centres = [r["center"] for r in result.centers.collect()]
    log.info("order clustering: %d centres %s, test cost %s", len(centres), centres, cost)
    return scored


def order_cluster_centers_job(spark: SparkSession, data_dir: str, k: int = 20, seed: int = 1) -> DataFrame:
    """The fitted centres with the number of test rows and the test cost in each cluster.

    Summed over clusters, ``test_cost`` is the clustering's test cost.
    """
    checkpoint_root(spark)
    features = clustering.sales_features(_sales(spark, data_dir)).checkpoint(eager=True)
    result = clustering.order_clustering(features, k=k, seed=seed)
    per_cluster = result.scored.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("test_rows"), F.sum("sq_distance").alias("test_cost")
    )
    return result.centers.join(per_cluster, "cluster", "left").select(
        "cluster", "center",
        F.coalesce("test_rows", F.lit(0)).cast("bigint").alias("test_rows"),
        F.coalesce("test_cost", F.lit(0.0)).alias("test_cost"),
    )


def sales_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows exported more than once, with their source files."""
    return sales.sales_copies(_sales(spark, data_dir))


def late_sales_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales rows and files per whole days between order time and arrival."""
    return sales.late_sales_report(_sales(spark, data_dir))


def table_preview_job(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The first ``n`` sales rows by sale id; the schema is logged."""
    feed = _sales(spark, data_dir)
    log.info("sales_export schema:\n%s", preview.schema_report(feed))
    return preview.table_preview(feed, n)


def customer_retention_job(spark: SparkSession, data_dir: str, offset_minutes: int = sales.LOCAL_OFFSET_MINUTES) -> DataFrame:
    """How many customers of each first-purchase month buy again in later months, and what they spend."""
    return sales.customer_retention(_sales(spark, data_dir), offset_minutes)


def refund_matches_job(spark: SparkSession, data_dir: str, days: int = 30) -> DataFrame:
    """Each refund with the sale of at most ``days`` days before that it most likely pays back."""
    return sales.refund_matches(_sales(spark, data_dir), days)


def add_buyer_summaries(spark: SparkSession, new_sales: DataFrame, store: str) -> DataFrame:
    """Add sales to a store of one summary per day and return all summaries.

    Only the months that the sales date from are read and written. Sales that
    were added before change nothing.
    """
    checkpoint_root(spark)
    fresh = sales.buyer_summaries(new_sales).checkpoint()
    month = F.date_format("sale_date", "yyyy-MM")
    months = [r.month for r in fresh.select(month.alias("month")).distinct().collect()]  # at most one a calendar month
    stored = read_parts(spark, store, months)
    if months:
        commit_parts(store, fresh if stored is None else sales.merged_summaries(fresh.unionByName(stored)), month)
    summaries = read_parts(spark, store)
    return fresh if summaries is None else summaries


def active_buyers_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """About how many different customers bought in the week and in the month up to each day."""
    summaries = add_buyer_summaries(spark, _sales(spark, data_dir), store or f"{new_work_dir(spark, 'active_buyers')}/store")
    return sales.distinct_buyers(summaries, {"buyers_7d": 7, "buyers_30d": 30})
