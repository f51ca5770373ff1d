"""Ready-to-run jobs over a data folder, one per operator of this package.

Each takes the session and the folder that holds the Parquet tables, reads its
whole table and returns one narrow row per document, page, piece or query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ventwatch.llm import (alignment, jaccard, licenses, lines, mixing, neighbours, packing, quality,
                           resampling, simhash, toxicity, warc)
from ventwatch.llm.links import checkpointed
from ventwatch.session import work_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents")).select(
        "doc_id", simhash.hex_code("code").alias("fingerprint"), "component_id")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    pieces = packing.tokenized_pieces(_table(spark, data_dir, "documents"))
    return packing.pack(pieces).select("doc_id", "piece", "start", "length", "ids_crc32",
                                       "sequence_id", "offset")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a 5:2:1 mix of the sources takes from every document."""
    docs = _table(spark, data_dir, "documents")
    return mixing.counted(docs, mixing.mixing_plan(docs)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC bundles, then report every record as read back and its place."""
    path = work_path(spark, "warc")
    warc.write_bundles(_table(spark, data_dir, "pages"), path)
    return warc.read_records(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to",
        "path", "frame_start", "frame_bytes", "offset")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors, by cosine, of every fiftieth one."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, hard failures and the weakly supervised verdict for every document."""
    counts = checkpointed(quality.with_votes(quality.measured(_table(spark, data_dir, "documents"))))
    failed = ((F.col("n_words") < quality.MIN_WORDS)
              | (100 * F.col("n_repeat_words") > 50 * F.col("n_words")))
    return quality.judged(counts).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & F.col("good")).alias("kept"), "quality")


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """The model that learns from all labelled documents but the held-out quarter."""
    return toxicity.train(docs, labels, ~_held_out())


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, from labels outside the held-out quarter."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    model = toxicity_model(docs, _table(spark, data_dir, "labels"))
    return toxicity.toxicity_scores(docs, model).select(
        "doc_id", _held_out().alias("held_out"), F.col("toxicity").alias("score"),
        (F.col("toxicity") >= toxicity.THRESHOLD).cast("int").alias("predicted"))


def _held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices found in every document."""
    return licenses.scan(_table(spark, data_dir, "documents")).withColumnRenamed("places", "n_base")


def line_deduplicated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the lines that nearly repeat elsewhere."""
    return lines.without_repeated_lines(_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of documents that share most of their word 5-grams."""
    return jaccard.similar_documents(_table(spark, data_dir, "documents"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How two tokenizers' tokens of every document align, and how common the id pairs are."""
    return alignment.aligned(_table(spark, data_dir, "documents")).select(
        "doc_id", *alignment.COUNTS, "n_best", "count_sum", "groups_sha256")


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their weight, and the rank of those drawn to resemble the benchmark."""
    return resampling.resample(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark")).select(
        "doc_id", "n_features", "weight", "score", "rank")
