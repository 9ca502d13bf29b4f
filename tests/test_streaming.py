"""Streams equal their batch jobs, after several micro-batches, late rows and restarts."""

import datetime as dt
import os
from harvestlake.operators import sales as sales_ops
from harvestlake.streaming import sales as sales_stream
from harvestlake.sources.tables import schema_of

HEADER = "sale_id,first_name,customer_id,order_date,order_subtotal,unit_price,quantity,source_file,received_at"


def write_csv(folder, name, lines, mtime):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write("\n".join([HEADER, *lines]) + "\n")
    os.utime(path, (mtime, mtime))


def row(i, name, day, amount, file):
    return f"{i},{name},{i},{day}T10:00:00.000000Z,{amount},1.0,1,{file},2018-12-05T00:00:00.000000Z"


def batch_spend(spark, folder):
    batch = spark.read.schema(schema_of("sales_export")).options(**sales_stream.SALES_CSV_OPTIONS).csv(folder)
    return sorted(sales_ops.daily_spend(batch).collect())


def test_snapshot_writer_skips_half_written_attempts(spark, scratch):
    out = f"{scratch}/snapshots"
    # A half-written attempt of epoch 0, as a crash during the write leaves it.
    os.makedirs(f"{out}/epoch=0/attempt=dead/_temporary")
    write = sales_stream.write_complete_snapshots(out)
    write(spark.createDataFrame([("A", 1.0)], "first_name string, spend double"), 0)
    write(spark.createDataFrame([("A", 9.0)], "first_name string, spend double"), 0)
    assert [r["spend"] for r in sales_stream.latest_snapshot(spark, out).collect()] == [1.0]
