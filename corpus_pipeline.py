"""Corpus pipeline: filter by quality, remove boilerplate, deduplicate, decontaminate and tokenize.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All stages except tokenization preserve the input schema. See each operator's docstring for how it
handles nulls, empty text and duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playledger.llm.boilerplate import remove_boilerplate
from playledger.llm.decontamination import drop_contaminated
from playledger.llm.near_duplicates import drop_near_duplicates
from playledger.llm.piece_codec import encode_documents
from playledger.llm.piece_model import read_piece_model
from playledger.llm.quality import drop_low_quality
from playledger.llm.queries import read_table, read_trusted_ids
from playledger.sources.scratch import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no words or with low likelihood under a model of trusted text."""
    return drop_low_quality(docs, read_trusted_ids(spark, sf_dir))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many sources, without dropping any documents."""
    return remove_boilerplate(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest document ID in each cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's ``doc_id``, token ``ids`` (including EOS) and token count."""
    encoded = encode_documents(docs, read_piece_model())
    return encoded.withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("quality_filter", filter_quality),
    ("line_dedup", strip_boilerplate),
    ("near_dedup", deduplicate),
    ("decontamination", decontaminate),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
