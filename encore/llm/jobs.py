"""Corpus jobs over a folder of tables (``documents``, ``pages``, ``benchmark``, ``labels``): one function per result."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.batches import stored
from encore.llm.benchmark_windows import find_benchmark_windows, span_total
from encore.llm.column_suffixes import drop_repeats, find_repeats
from encore.llm.config_packing import pack_documents
from encore.llm.html_blocks import extract_main_text
from encore.llm.license_notices import find_licenses
from encore.llm.quality_divergence import score_quality
from encore.llm.secret_randomness import FORMATS, KINDS, find_secrets
from encore.llm.simhash_variants import simhash_components
from encore.llm.toxicity_cnn import labelled_sample, score_toxicity, train_toxicity
from encore.llm.vector_codes import compress_vectors, with_label_error
from encore.llm.warc_chunks import read_warc, record_summaries, write_warc
from encore.sources.storage import fresh_dir
from encore.sources.tables import source_table


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's word and repetition counts, its distances to its language's usual make-up, and the verdict."""
    scored = score_quality(source_table(spark, data_dir, "documents"))
    return scored.select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "kept", "char_distance", "word_distance",
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document's tokens lies in training sequences of 4096 tokens."""
    placed = pack_documents(source_table(spark, data_dir, "documents"), with_ids=False)
    return placed.select(
        F.col("id").alias("doc_id"), "piece", "start", F.col("length").cast("long").alias("length"),
        F.col("crc32").alias("ids_crc32"), F.col("sequence").alias("sequence_id"), "offset",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash fingerprint and the smallest document it is linked to by 2 or fewer differing bits."""
    found = simhash_components(source_table(spark, data_dir, "documents"))
    return found.select(
        F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document: words inside a ten-word benchmark window, and a digest of the benchmark items found."""
    found = find_benchmark_windows(
        source_table(spark, data_dir, "documents"), source_table(spark, data_dir, "benchmark")
    )
    return found.select(
        F.col("id").alias("doc_id"), "n_words", span_total().alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets found in each document: counts by format, a digest of those spans, and all spans as text."""
    found = find_secrets(source_table(spark, data_dir, "documents"))
    names = F.array(*map(F.lit, KINDS))

    def listed(spans):
        parts = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"]))
        return F.array_join(parts, ",")

    def count(number: int):
        return F.size(F.filter("spans", lambda s: s["kind"] == number)).cast("long")

    counts = [count(i).alias(f"n_{kind}") for i, kind in enumerate(FORMATS)]
    formats = F.filter("spans", lambda s: s["kind"] < len(FORMATS))
    return found.select(
        F.col("id").alias("doc_id"), *counts, F.sha2(listed(formats), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's named licenses: exact phrases, and notices that may hold a few wrong letters.

    ``score`` is the share of right letters of the best notice, 1 if a phrase stands there exactly, 0 if nothing is found.
    """
    found = find_licenses(source_table(spark, data_dir, "documents"))
    words, named = F.col("phrases.word"), F.col("phrases.label")
    best = F.array_max(F.transform("notices", lambda n: 1 - n["errors"] / n["letters"]))

    def listed(labels):
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    return found.select(
        F.col("id").alias("doc_id"), "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min(words).alias("first_word"), F.array_max(words).alias("last_word"), listed(named).alias("base_labels"),
        listed(F.concat(named, F.col("notices.label"))).alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(best, F.lit(0.0))).alias("score"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC archives in the shared folder, and describe the records read back from them."""
    path = fresh_dir(spark, "warc")
    write_warc(source_table(spark, data_dir, "pages"), path)
    found = record_summaries(read_warc(spark, path))
    return found.select(
        F.col("id").alias("page_id"), F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        "record_type", "refers_to",
    )


def document_toxicity(spark: SparkSession, data_dir: str, per_label: int = 3000) -> DataFrame:
    """Each document's toxicity score from a classifier trained on at most ``per_label`` rows of either label.

    Rows whose id's checksum is divisible by five are held out: their labels are never read.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    docs = source_table(spark, data_dir, "documents")
    model = train_toxicity(*labelled_sample(docs, source_table(spark, data_dir, "labels").where(~held_out), per_label))
    scored = score_toxicity(docs, model).withColumnRenamed("id", "doc_id")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, without what surrounds the article."""
    found = extract_main_text(source_table(spark, data_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's bytes left when every passage of 100 bytes that also stands earlier in the corpus is removed."""
    left = drop_repeats(find_repeats(source_table(spark, data_dir, "documents")))
    return left.select(
        F.col("id").alias("doc_id"), "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"), "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's four-byte code and its error, with the error of its label and a digest of the codebooks."""
    coded, books = compress_vectors(source_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return with_label_error(stored(coded, "vector-codes")).select(
        F.col("id").alias("vec_id"), F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(digest).alias("codebooks_sha256"),
    )
