"""Cut a corpus into shards that all match the mixture of its sources.

The rows of each source are put in a seeded random order and get their
fractional rank in it, (rank + 1/2) / rows of the source. Sorted by that
fraction, the sources interleave in proportion to their sizes at every point,
so equal cuts of the sorted rows give shards whose row counts differ by one at
most and whose mixtures match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from harvestlake.operators.common import bounded_broadcast, dense_index


def stratified_shards(rows: DataFrame, shards: int, source: str = "source", key: str = "doc_id",
                      seed: int = 0) -> DataFrame:
    """All columns of ``rows`` with ``shard`` (from 0) and ``slot`` (its place in the shard, from 0) added.

    Both sorts carry the given columns, so pass a narrow table and join texts
    afterwards. Ranks come from range-partitioned sorts: no source, however
    large, meets in one task. Columns named shard or slot are replaced. Null
    sources form a source of their own; rows with equal keys are all kept, in
    any order. An empty table gives no shards.
    """
    kept = [c for c in rows.columns if c not in ("shard", "slot")]
    dealt = rows.select(F.struct(*kept).alias("row"), F.coalesce(F.concat(F.lit("0"), rows[source].cast("string")), F.lit("1"))
                        .alias("stratum"), F.xxhash64(rows[key], F.lit(seed)).alias("dealt"), rows[key].alias("key"))
    ranked = dense_index(dealt, ["stratum", "dealt", "key"], "place")
    strata = ranked.groupBy("stratum").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("rows")).checkpoint()
    ranked = ranked.join(bounded_broadcast(strata, stored=True), "stratum")
    fraction = (F.col("place") - F.col("first") + 0.5) / F.col("rows")
    mixed = dense_index(ranked.select("row", "dealt", "key", fraction.alias("fraction")), ["fraction", "dealt", "key"], "place")
    total = strata.agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]
    shard = F.expr(f"place * {shards} div {max(total, 1)}")
    # The first place p of shard s is the least with p * shards >= s * total.
    start = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return mixed.select("row.*", "place", shard.cast("int").alias("shard")).withColumn(
        "slot", F.col("place") - start).drop("place")
