"""Complete jobs over a data folder: each reads ``<data_dir>/<table>.parquet`` and returns its result."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from harvestlake.llm import exact_search, graph_search, licences, mixing, personal_data, piece_encoding, quality, sharding, simhash
from harvestlake.llm.language import identify_languages, learn_languages
from harvestlake.llm.toxicity import learn_toxicity, score_toxicity
from harvestlake.llm.vector_codes import compress_vectors, is_finite_vector
from harvestlake.llm.vectors import usable_vectors
from harvestlake.operators.common import bounded_broadcast
from harvestlake.sources.tables import table_path

SHARDS = 24


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, table))


def fold(doc_id: Column, folds: int) -> Column:
    """A document's fold, from the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def encode_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SentencePiece ids, with the text decoded from them."""
    docs = read(spark, data_dir, "documents")
    encoded = docs.select("doc_id", piece_encoding.round_trip(docs["text"], piece_encoding.read_model()).alias("_both"))
    encoded = encoded.select("doc_id", "_both.token_ids", "_both.decoded")
    return encoded.select("doc_id", F.when(F.col("token_ids").isNotNull(), F.size("token_ids")).alias("n_tokens"),
                          "token_ids", "decoded")


def licence_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that each document names or contains."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", "text")
    return licences.scan_licences(docs).select("doc_id", "source", "licences", "notices")


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the weighted mix of all sources takes."""
    mixed = mixing.mix_sources(read(spark, data_dir, "documents"), keep=["doc_id", "source"])
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def shard_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of each document, every shard with the mixture of the whole."""
    docs = read(spark, data_dir, "documents")
    encoded = docs["text"].cast("binary")
    rows = docs.select("doc_id", "source", (F.coalesce(F.octet_length(encoded), F.lit(0)) + 8).cast("bigint").alias("size"),
                       F.crc32(encoded).alias("text_crc32"))
    dealt = sharding.stratified_shards(rows, SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "source")


def language_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document; a quarter of the labelled ones is held out from learning."""
    docs = read(spark, data_dir, "documents")
    held_out = fold(docs["doc_id"], 4) == 2
    names, logs = learn_languages(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), names, logs)
    return found.select("doc_id", "held_out", "lang_pred", "score", "languages")


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity score of each document; a third of the labels is held out from learning."""
    docs = read(spark, data_dir, "documents")
    labels = read(spark, data_dir, "labels")
    model = learn_toxicity(docs, labels.where(fold(labels["doc_id"], 3) != 1))
    scored = score_toxicity(docs.select("doc_id", "text", (fold(docs["doc_id"], 3) == 1).alias("held_out")), model)
    return scored.select("doc_id", "held_out", "score", "predicted")


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds mail addresses, IP addresses, card numbers and phone numbers."""
    found = personal_data.find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of each document and the group of near duplicates that it belongs to."""
    return simhash.near_duplicate_groups(read(spark, data_dir, "documents"))


def _queries(vectors: DataFrame) -> DataFrame:
    """Every fiftieth vector by id is a query."""
    return vectors.where(F.col("vec_id") % 50 == 0)


def exact_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors of greatest integer inner product with each query vector."""
    vectors = usable_vectors(read(spark, data_dir, "embeddings"))
    return exact_search.exact_top_k(vectors, _queries(vectors), k=5)


def graph_neighbours_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors by cosine that the graph index finds for each query vector."""
    vectors = usable_vectors(read(spark, data_dir, "embeddings"))
    return graph_search.nearest(graph_search.build_index(vectors), _queries(vectors), k=5)


def text_quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are worth keeping, by plain rules and by how near they are to their language."""
    m = F.col("measures")
    return quality.judge_texts(read(spark, data_dir, "documents")).select(
        "doc_id", m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words, "base_failed", "kept",
        F.col("nearest.words").alias("word_distance"), F.col("nearest.characters").alias("character_distance"))


def vector_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each vector as the numbers of its parts' codebook entries, with what the compression loses."""
    vectors = read(spark, data_dir, "embeddings").where(is_finite_vector(F.col("embedding")))
    whole = vectors.withColumn("vector", F.transform("embedding", lambda x: F.floor(4096 * x.cast("double"))))
    coded, books = compress_vectors(whole, keep=("vec_id", "label"))
    errors = bounded_broadcast(coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(errors, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), "")).alias("code"),
        "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
