"""Predefined queries that run the LLM data operators on a folder of Parquet tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.boilerplate import boilerplate_report
from playledger.llm.decontamination import contamination_report
from playledger.llm.licenses import scan_licenses
from playledger.llm.main_text import extract_main_text
from playledger.llm.near_duplicates import cluster_near_duplicates
from playledger.llm.neighbours import find_nearest_neighbours
from playledger.llm.piece_codec import encode_documents
from playledger.llm.piece_model import read_piece_model
from playledger.llm.quality import compute_quality_scores
from playledger.llm.repeats import remove_duplicate_substrings
from playledger.llm.token_counts import count_tokens, build_wordpiece_vocabulary

QUERY_SAMPLE_INTERVAL = 20
NUM_NEIGHBOURS = 20


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def read_trusted_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return the IDs of documents labelled as high quality and not flagged as toxic."""
    is_trusted = (F.col("quality") == 1) & ~F.col("toxic").eqNullSafe(1)
    return read_table(spark, folder, "labels").filter(is_trusted).select("doc_id")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its IDs and decoded text."""
    docs = read_table(spark, folder, "documents")
    return encode_documents(docs, read_piece_model(), with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    vectors = read_table(spark, folder, "embeddings")
    queries = vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return find_nearest_neighbours(queries, vectors, NUM_NEIGHBOURS)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each document's perplexity and check it against the threshold for its language."""
    return compute_quality_scores(
        read_table(spark, folder, "documents"), read_trusted_ids(spark, folder)
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-document substring deduplication statistics and a hash of the remaining bytes."""
    return remove_duplicate_substrings(read_table(spark, folder, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's contamination flag, benchmark overlap count and matched word count."""
    docs, benchmark = (
        read_table(spark, folder, name) for name in ("documents", "benchmark")
    )
    n_matched = F.aggregate("overlaps.n_matched", F.lit(0), lambda acc, x: acc + x)
    return contamination_report(docs, benchmark).select(
        "doc_id",
        "contaminated",
        F.size("overlaps").alias("n_overlaps"),
        n_matched.alias("n_matched"),
    )


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the words, WordPiece tokens and out-of-vocabulary words in each document."""
    vocabulary = build_wordpiece_vocabulary(read_piece_model())
    return count_tokens(read_table(spark, folder, "documents"), vocabulary)


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Find the licence notices in each document and their positions."""
    return scan_licenses(read_table(spark, folder, "documents"))


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    articles = extract_main_text(read_table(spark, folder, "pages"))
    return articles.withColumn("n_chars", F.length("text").cast("long"))


def boilerplate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines shared by ten or more sources from each document."""
    return boilerplate_report(read_table(spark, folder, "documents"))
