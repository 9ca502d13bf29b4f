"""Order clustering: k-means over unit price, quantity and weekday.

Features are column expressions over the row and the table of weekdays, so
computing them is a narrow projection.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructField, StructType

from harvestlake.operators.common import bounded_broadcast
from harvestlake.operators.sales import weekday_index, with_weekday


def sales_features(sales: DataFrame, numeric_cols: tuple[str, ...] = ("unit_price", "quantity")) -> DataFrame:
    """Per sales row with an order date: weekday, its index and the feature array.

    Features are the numbers, unscaled, and the one-hot encoded weekday without
    its last category: W - 1 entries for W weekdays, none for a single one.
    """
    index = weekday_index(sales).select("weekday", "weekday_index", F.count(F.lit(1)).over(Window.partitionBy()).alias("_days"))
    rows = with_weekday(sales).join(F.broadcast(index), "weekday")  # at most seven rows
    places = F.filter(F.array(*[F.lit(i) for i in range(7)]), lambda i: i < F.col("_days") - 1)
    encoded = F.transform(places, lambda i: (i == F.col("weekday_index")).cast("double"))
    features = F.concat(F.array(*[F.col(c).cast("double") for c in numeric_cols]), encoded)
    return rows.select("sale_id", "weekday", "weekday_index", features.alias("features"))


def split_fraction(cols: list[str], seed: int) -> Column:
    """A uniform value in [0, 1) from a seeded hash of the row's columns.

    Unlike ``randomSplit``, the value depends only on the row's content and the
    seed, never on partitioning or task order, so reruns repeat exactly.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (F.pmod(h, F.lit(1 << 40)).cast("double") / float(1 << 40))


def train_test_split(rows: DataFrame, weights: tuple[float, float] = (0.8, 0.2), seed: int = 42,
                     hash_cols: list[str] | None = None) -> DataFrame:
    """Add ``is_train``: true for about ``weights[0] / sum(weights)`` of the rows."""
    total = float(sum(weights))
    cut = weights[0] / total
    cols = hash_cols or rows.columns
    return rows.withColumn("is_train", split_fraction(cols, seed) < F.lit(cut))


@dataclass
class ClusteringResult:
    model: KMeansModel | None
    centers: DataFrame
    scored: DataFrame
    test_cost: float | None = None


def centers_frame(spark: SparkSession, model: KMeansModel | None) -> DataFrame:
    """The fitted centres as a small table (cluster, center)."""
    rows = [(i, [float(x) for x in c]) for i, c in enumerate(model.clusterCenters() if model else [])]
    schema = StructType([
        StructField("cluster", IntegerType(), False),
        StructField("center", ArrayType(DoubleType(), False), False),
    ])
    return spark.createDataFrame(rows, schema)


def squared_distance(a: Column, b: Column) -> Column:
    """Squared Euclidean distance of two equally long arrays."""
    diffs = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.aggregate(diffs, F.lit(0.0), lambda acc, d: acc + d)


def order_clustering(features: DataFrame, k: int = 20, seed: int = 1, max_iter: int = 20,
                     tol: float = 1e-4, weights: tuple[float, float] = (0.8, 0.2),
                     split_seed: int = 42) -> ClusteringResult:
    """Fit k-means on the training share and score the held-out rows.

    ``features`` must hold ``sale_id`` and ``features`` (array<double>). The
    caller should pass a checkpointed or persisted frame so that the features
    are computed once for fitting and scoring.
    """
    spark = features.sparkSession
    split = train_test_split(features.select("sale_id", "features"), weights, split_seed,
                             hash_cols=["sale_id", "features"])
    vec = split.withColumn("features_vec", array_to_vector(F.col("features")))
    train = vec.where("is_train")
    test = vec.where("NOT is_train")
    if train.isEmpty():  # nothing to fit: no centres, and no row can be scored
        centers = centers_frame(spark, None)
        scored = test.where(F.lit(False)).join(centers, F.lit(True)).select(
            "sale_id", "features", "cluster", "center", F.lit(0.0).alias("sq_distance"))
        return ClusteringResult(model=None, centers=centers, scored=scored)
    # Row by row: the blocked solver fails if the rows have fewer different points than k.
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="features_vec",
                   predictionCol="cluster", solver="row").fit(train)
    centers = centers_frame(spark, model)
    scored = (
        model.transform(test)
        .select("sale_id", "features", F.col("cluster").cast("int").alias("cluster"))
        .join(bounded_broadcast(centers), "cluster")
        .select("sale_id", "features", "cluster", "center",
                squared_distance(F.col("features"), F.col("center")).alias("sq_distance"))
    )
    return ClusteringResult(model=model, centers=centers, scored=scored)
