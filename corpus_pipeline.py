"""From raw documents to a training mixture, in five stages.

Each stage takes the session, the documents that the stage before kept and the
folder of the other tables. What it returns is stored and read again as the
next one's input. The first four drop rows and keep all columns; the last
returns the mixture, cut into blocks of words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from saldo.llm import decontamination, exact_duplicates, mixture, near_duplicates, quality
from saldo.storage import new_run_dir, stored


def _only(docs: DataFrame, judged: DataFrame, keep: str) -> DataFrame:
    """The documents whose id has a row in ``judged`` that meets the condition ``keep``.

    The ids to drop are stored first. Spark then knows their size, and joins a
    short list without shuffling the texts.
    """
    verdicts = judged.groupBy(F.col("doc_id").alias("dropped_id")).agg(F.bool_or(F.expr(keep)).alias("keep"))
    dropped = stored(verdicts.where("not keep").select("dropped_id"), "dropped_documents")
    return docs.join(dropped, docs.doc_id.eqNullSafe(dropped.dropped_id), "left_anti")


def drop_low_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the quality network, learned from the labelled ones, does not reject."""
    return quality.keep_good(docs, quality.document_network(spark, docs, root))


def drop_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of equal texts."""
    return _only(docs, exact_duplicates.exact_duplicates(docs, "doc_id", new_run_dir(spark, "duplicate_index")), "kept")


def drop_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each component of texts that share 80% of their five-word shingles."""
    return _only(docs, near_duplicates.shingle_components(docs, "doc_id"), "doc_id <=> component_id")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without ten consecutive words of a benchmark item."""
    return _only(docs, decontamination.contamination(docs, "doc_id", spark.read.parquet(f"{root}/benchmark.parquet"), "item_id"), "not contaminated")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The training mixture: each slot's words, with the documents they come from."""
    return mixture.mix_sources(docs, "doc_id").texts(docs, "doc_id")


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_duplicates", drop_copies),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_passages),
    ("source_mixture", mix),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages, from the documents table of ``root`` to the mixture."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name)
    return docs
