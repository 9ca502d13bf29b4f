"""Append-only and versioned table stores.

Stores never delete or overwrite what is already there. A versioned store
keeps each state in its own ``version=N`` folder; readers take the highest
version, and a merge writes the next one. A version may also hold only the parts
(such as months) that changed; its manifest then names the folder of every part.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from harvestlake.sinks.files import write_table
from harvestlake.sinks.fs import committed, path_exists, subfolders


MANIFEST = "part string, folder string"


def append_counted(df: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None,
                   partition_by: list[str] | None = None) -> int:
    """Append rows to a store and return how many were written (counted during the write)."""
    obs = Observation("appended")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.format(fmt).mode("append").options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return int(obs.get["rows"])


def try_read(spark: SparkSession, path: str, fmt: str = "parquet", schema=None) -> DataFrame | None:
    """Read a store, or None when it does not exist yet."""
    if not path_exists(spark, path):
        return None
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    try:
        df = reader.load(path)
        df.schema  # resolve now so a missing path fails here
        return df
    except AnalysisException:
        return None


def _version_numbers(spark: SparkSession, path: str, committed_only: bool = True) -> list[int]:
    """Numbers of the ``version=N`` folders of a store, read from the folder listing only."""
    numbers = []
    for name in subfolders(spark, path):
        if name.startswith("version=") and name[8:].isdigit():
            if not committed_only or committed(spark, f"{path.rstrip('/')}/{name}"):
                numbers.append(int(name[8:]))
    return numbers


def latest_version(spark: SparkSession, path: str) -> tuple[int, DataFrame | None]:
    """The highest committed version of a versioned store and its rows (0, None when empty).

    Only the newest version's files are read; a version without a commit
    marker (a run that failed while writing) is ignored.
    """
    numbers = _version_numbers(spark, path)
    if not numbers:
        return 0, None
    top = max(numbers)
    return top, spark.read.parquet(f"{path.rstrip('/')}/version={top}")


def next_version(spark: SparkSession, path: str) -> int:
    """A version number no folder of the store uses yet, committed or not."""
    return max(_version_numbers(spark, path, committed_only=False), default=0) + 1


def write_version(df: DataFrame, path: str, version: int, partition_by: list[str] | None = None) -> str:
    """Write the next state of a versioned store; fails if that version exists."""
    target = f"{path.rstrip('/')}/version={version}"
    write_table(df, target, partition_by=partition_by)
    return target


def current_parts(spark: SparkSession, path: str) -> dict[str, str]:
    """The parts of a store written by :func:`commit_parts`, each with the folder that holds its present rows.

    They are listed in the newest finished version's manifest, so however many
    versions a store has, one small file is read.
    """
    root = path.rstrip("/")
    finished = [n for n in _version_numbers(spark, path, committed_only=False) if committed(spark, f"{root}/version={n}/manifest")]
    if not finished:
        return {}
    return {r.part: r.folder for r in spark.read.schema(MANIFEST).json(f"{root}/version={max(finished)}/manifest").collect()}


def read_parts(spark: SparkSession, path: str, parts: Iterable[str] | None = None) -> DataFrame | None:
    """The present rows of the named parts of a store (of all, by default); None when it has none of them."""
    current = current_parts(spark, path)
    folders = [current[p] for p in (current if parts is None else parts) if p in current]
    return spark.read.parquet(*[f"{path.rstrip('/')}/{f}" for f in folders]) if folders else None


def commit_parts(path: str, rows: DataFrame, part: Column, **tables: DataFrame) -> None:
    """Replace parts of a store by ``rows``, divided by the text ``part``; each part must be given whole.

    ``tables`` are further parts, under their names. All are written into one new
    version. Its manifest comes last, so a reader sees either all of them or, as
    after a failure, none. What earlier versions wrote stays as it is.
    """
    spark, root = rows.sparkSession, path.rstrip("/")
    version = f"version={next_version(spark, path)}"
    write_table(rows.withColumn("part", part).hint("rebalance", "part"), f"{root}/{version}/rows", partition_by=["part"])
    folders = {name[5:]: f"{version}/rows/{name}" for name in subfolders(spark, f"{root}/{version}/rows") if name.startswith("part=")}
    for name, table in tables.items():
        write_table(table, f"{root}/{version}/{name}")
        folders[name] = f"{version}/{name}"
    manifest = spark.createDataFrame(list((current_parts(spark, path) | folders).items()), MANIFEST)
    write_table(manifest.coalesce(1), f"{root}/{version}/manifest", fmt="json")
