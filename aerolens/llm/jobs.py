"""Corpus jobs: each reads a folder of Parquet tables and applies one operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.decontamination import find_leaks
from aerolens.llm.identifiers import KINDS, find_identifiers
from aerolens.llm.language import identify_languages, learn_languages
from aerolens.llm.jaccard import similar_groups
from aerolens.llm.licenses import scan_licences
from aerolens.llm.packing import pack_documents
from aerolens.llm.quality import learn_quality, score_quality
from aerolens.llm.simhash import near_duplicate_groups
from aerolens.llm.tables import read_table, stored
from aerolens.llm.toxicity import learn_toxicity, score_toxicity
from aerolens.llm.warc import plan_revisits, read_archives, write_archives
from aerolens.storage import fresh_dir


def fold(folds: int) -> Column:
    """Which of ``folds`` parts a document belongs to, by a checksum of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical documents: 3-word shingles, at most 2 differing bits."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"),
                                 shingle_words=3, radius=2)


def shingle_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their 5-word shingles."""
    return similar_groups(read_table(spark, data_dir, "documents"), words=5, percent=80)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the labels is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_toxicity(docs, read_table(spark, data_dir, "labels"), learn_from=fold(5) != 0)
    return score_toxicity(docs, model).select(
        "doc_id", (fold(5) == 0).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document; a third of them is held out of training."""
    docs = read_table(spark, data_dir, "documents")
    model = learn_languages(docs, learn_from=fold(3) != 1)
    return identify_languages(docs, model).select(
        "doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, whole or nearly so."""
    return find_leaks(read_table(spark, data_dir, "documents"),
                      read_table(spark, data_dir, "benchmark"))


def warc_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list what the archives hold."""
    pages = read_table(spark, data_dir, "pages").select(
        F.col("page_id").alias("key"), F.col("url").alias("uri"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    revisits = stored(plan_revisits(pages.select(
        "key", F.sha1("payload").alias("digest"), F.octet_length("payload").alias("size"))), "warc")
    folder = fresh_dir(spark, "warc")
    write_archives(pages, revisits, folder, date="2024-01-01T00:00:00Z")
    return read_archives(spark, folder).select(
        F.col("key").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of 8192 characters.

    No sequence holds two documents of one source or two copies of a text.
    """
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(docs.select(
        "doc_id", F.char_length("text").alias("length"), "source",
        F.xxhash64("text").alias("cluster")), capacity=8192)


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences stated in every document."""
    return scan_licences(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learnt without labels."""
    docs = read_table(spark, data_dir, "documents")
    return score_quality(docs, learn_quality(docs))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts, and places as ``kind:start:end``.

    The counts and ``base_sha256`` cover e-mail and IP addresses, card and
    phone numbers; ``spans`` lists keys and what patterns add as well.
    """
    found = find_identifiers(read_table(spark, data_dir, "documents"))
    written = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    of_kind = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    counts = [of_kind(kind).alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(written("base"), 256).alias("base_sha256"),
                        written("spans").alias("spans"))
