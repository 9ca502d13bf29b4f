"""From raw documents to token ids: the stages that a training corpus passes through."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlake.llm import jobs, mixing, personal_data, piece_encoding, simhash
from harvestlake.llm.toxicity import learn_toxicity, score_toxicity
from harvestlake.session import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects; it learns from the labels of the data folder."""
    model = learn_toxicity(docs, jobs.read(spark, data_dir, "labels"))
    return score_toxicity(docs.withColumn("_kept", F.struct(*docs.columns)), model).where("predicted = 0").select("_kept.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row, the one of least id, of each group of near duplicates.

    Ids may be repeated or missing: rows are told apart by a number of their own,
    which is stored first so that it stays the same. Rows without an id come last.
    """
    numbered = f"{new_work_dir(spark, 'near_duplicates')}/rows"
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.monotonically_increasing_id().alias("number"))
    docs.withColumn("_row", row).write.parquet(numbered)
    rows = spark.read.parquet(numbered)
    groups = simhash.near_duplicate_groups(rows, doc_id="_row")
    extra = groups.where(F.col("doc_id.number") != F.col("component_id.number")).select(F.col("doc_id.number").alias("_number"))
    return rows.join(extra, F.col("_row.number") == F.col("_number"), "left_anti").select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in all texts by the name of its kind."""
    masked = docs.withColumn("text", personal_data.mask_personal_data(docs["text"]))
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights; a document taken twice is in the result twice."""
    return mixing.repeat_rows(mixing.mix_sources(docs), docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents as SentencePiece ids."""
    encoded = piece_encoding.encode_documents(docs, piece_encoding.read_model())
    return encoded.select("doc_id", "source", "lang", "n_tokens", "token_ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
    ("token ids", encode_texts),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages over the documents of a data folder; each stage's result is written and read by the next."""
    work = new_work_dir(spark, "corpus_pipeline")
    docs = jobs.read(spark, data_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{work}/{i}")
        docs = spark.read.parquet(f"{work}/{i}")
    return docs
