"""A training corpus from raw documents: quality rules, near duplicates, benchmark passages, secrets, packing.

Every stage reads what the one before it stored.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.batches import stored
from encore.llm.benchmark_windows import find_benchmark_windows
from encore.llm.config_packing import pack_documents
from encore.llm.quality_divergence import score_quality
from encore.llm.secret_randomness import find_secrets, redact
from encore.llm.simhash_variants import simhash_components
from encore.sources.tables import source_table


ROW = "corpus_row"


def _numbered(docs: DataFrame) -> DataFrame:
    """The documents with a number for each row, stored so that every reader sees the same numbers.

    Ids can't tell rows apart: they may be null, or used again for another text.
    """
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), "numbered-rows")


def _without(rows: DataFrame, found: DataFrame) -> DataFrame:
    """The numbered rows that are not among the ``id`` values of ``found``, without their numbers.

    The numbers of ``found`` are stored first, so Spark knows their size and shuffles the texts only if they are too many to send.
    """
    return rows.join(stored(found.select(F.col("id").alias(ROW)), "row-numbers"), ROW, "left_anti").drop(ROW)


def keep_good_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    rows = _numbered(docs)
    return _without(rows, score_quality(rows, id_col=ROW).where("NOT kept"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: that with the smallest id, or any if none has an id."""
    rows = _numbered(docs)
    groups = stored(simhash_components(rows, id_col=ROW).select("id", "component"), "near-duplicate-groups")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", ROW)
    places = rows.select("doc_id", ROW).join(groups, F.col(ROW) == F.col("id"))
    first = places.groupBy("component").agg(F.min(place).alias("first")).select(f"first.{ROW}")
    # Far fewer rows go than stay, so their numbers can be sent to the texts for longer.
    return _without(rows, groups.join(first, F.col("id") == F.col(ROW), "left_anti"))


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    rows = _numbered(docs)
    found = find_benchmark_windows(rows, source_table(spark, data_dir, "benchmark"), id_col=ROW)
    return _without(rows, found.where(F.size("spans") > 0))


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace every secret in the texts by a mark."""
    # The columns travel as one, so that none can clash with those of the search.
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))
    found = find_secrets(rows, keep=("document",)).select("document", redact(F.col("document.text"), F.col("spans")).alias("clean"))
    new = {"text": F.col("clean"), "n_chars": F.length("clean").cast("long")}
    return found.select(*[new.get(c, F.col("document")[c]).alias(c) for c in docs.columns])


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark passages", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; returns the packed pieces with their token ids."""
    rows = source_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        rows = stored(stage(spark, rows, data_dir), name.replace(" ", "-"))
    return rows
