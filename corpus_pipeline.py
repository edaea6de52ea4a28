"""From raw documents to packed training sequences.

Every stage works on what the one before has kept.  ``run`` writes the result
of each as Parquet in the shared storage and reads it back for the next, so a
lost executor never costs more than part of one stage.

Documents are named by ``doc_id``, which is expected to be distinct.  Rows
without one cannot be named by a decision and stay as they are, except that
the copies of a row are reduced to one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.decontamination import find_leaks
from aerolens.llm.identifiers import find_identifiers, redact
from aerolens.llm.language import UNKNOWN, identify_languages, learn_languages
from aerolens.llm.packing import pack_documents
from aerolens.llm.simhash import near_duplicate_groups
from aerolens.llm.tables import read_table, stored

SEQUENCE_CHARS = 8192


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Name the language of documents that lack one, and drop those in which none can be told.

    The languages are learnt from the documents that name theirs, and a name
    that is given stays.  If no document names one, all stay as they are.
    """
    model = learn_languages(docs)
    if not model.languages:
        return docs
    found = stored(identify_languages(docs, model).select("doc_id", "lang_pred"), "pipeline")
    unnamed = docs.where("lang IS NULL").select(F.col("doc_id").cast("long")).distinct()
    news = stored(found.join(unnamed, "doc_id", "left_semi").union(found.where(F.col("lang_pred") == UNKNOWN))
                  .groupBy(F.col("doc_id").alias("of")).agg(
                      F.min("lang_pred").alias("named"), F.bool_or(F.col("lang_pred") == UNKNOWN).alias("rejected"))
                  .where("of IS NOT NULL"), "pipeline")
    lang = F.coalesce(docs["lang"], news["named"])
    return docs.join(news, docs["doc_id"] == news["of"], "left").where(~F.coalesce(news["rejected"], F.lit(False))).select(
        *(lang.alias(c) if c == "lang" else docs[c] for c in docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near-duplicates."""
    groups = near_duplicate_groups(docs, shingle_words=3, radius=2)
    copies = stored(groups.where("doc_id <> component_id").select("doc_id").distinct(), "pipeline")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns).dropDuplicates(["doc_id", "text"])


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, whole or nearly so."""
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    return docs.join(stored(leaks.select("doc_id").distinct(), "pipeline"), "doc_id", "left_anti").select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data by its kind in brackets and count the characters anew."""
    found = stored(find_identifiers(docs).where("size(spans) > 0").select(
        F.col("doc_id").alias("of"), "text_key", "spans").dropDuplicates(["of", "text_key"]), "pipeline")
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.xxhash64("text") == F.col("text_key"))
    clean = F.when(F.col("spans").isNull(), F.col("text")).otherwise(redact(F.col("text"), F.col("spans")))
    return docs.join(found, same, "left").withColumn("text", clean).withColumn(
        "n_chars", F.when(F.col("spans").isNull(), F.col("n_chars")).otherwise(F.char_length("text"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack all texts into sequences of at most ``SEQUENCE_CHARS`` characters.

    Returns one row per piece: ``sequence_id``, ``offset``, ``doc_id``,
    ``start``, ``length`` and ``text``.  The pieces of a document, by
    ``start``, make up its text.
    """
    keyed = docs.select("doc_id", "text", "source", F.xxhash64("doc_id", "text").alias("row_key"))
    pieces = stored(pack_documents(keyed.select(
        F.col("row_key").alias("doc_id"), F.char_length("text").alias("length"), "source",
        F.xxhash64("text").alias("cluster")).dropDuplicates(["doc_id"]), SEQUENCE_CHARS), "pipeline")
    return keyed.join(pieces.withColumnRenamed("doc_id", "row_key"), "row_key").select(
        "sequence_id", "offset", "doc_id", "start", "length",
        F.expr("substring(text, cast(start + 1 as int), cast(length as int))").alias("text"))


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("personal_data", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder of tables."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs


#: Why a stage drops a document.
REASONS = {
    "language_id": "no language can be told",
    "simhash_near_dedup": "nearly the same as a document that stays",
    "benchmark_decontamination": "holds an item of a benchmark",
}


def source_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per source, how many documents each stage drops and why, to find bad sources.

    One row per ``source`` and dropping ``stage``, in which documents of the
    source were left: ``reason``, ``n_documents`` that reached the stage,
    ``n_dropped`` of them and their share.  A NULL source is a group of its own.
    """
    docs, parts = read_table(spark, data_dir, "documents"), []
    count = lambda rows, name: rows.groupBy("source").agg(F.count(F.lit(1)).alias(name))
    for place, (name, stage) in enumerate((s for s in STAGES if s[0] in REASONS), 1):
        kept = stored(stage(spark, docs, data_dir), f"report-{name}")
        before, after = count(docs, "n_documents"), count(kept, "n_kept").withColumnRenamed("source", "of")
        dropped = F.col("n_documents") - F.coalesce("n_kept", F.lit(0))
        parts.append(before.join(after, F.col("source").eqNullSafe(F.col("of")), "left").select(
            "source", F.lit(place).alias("place"), F.lit(name).alias("stage"), F.lit(REASONS[name]).alias("reason"),
            "n_documents", dropped.alias("n_dropped"), (dropped / F.col("n_documents")).alias("dropped_share")))
        docs = kept
    return reduce(DataFrame.union, parts)
