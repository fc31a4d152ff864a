"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before left, with all their
columns, and returns them changed; the last returns pieces of sequences.
``run`` stores the result of every stage in the session's shared work area,
so a stage never runs again because a later one lost an executor.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import langid, packing, pii, simhash, suffix_dedup
from tillflow.llm.tables import materialize, table


def _with_text(docs: DataFrame, text) -> DataFrame:
    """Replace the text and, where the documents have it, the number of characters."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Name the language of unlabelled documents, if any can be learned; those without any letter go."""
    found = langid.fit(docs).predict(F.col("text"))["lang"]
    named = docs.where(F.col("text").rlike(r"\p{L}")).withColumn("_language", found)
    return named.withColumn("lang", F.coalesce("lang", F.nullif("_language", F.lit(langid.UNDETERMINED)))).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of every near-duplicate group; one without an id only if none has any.

    Every row is a document of its own, also where ids repeat or are missing.
    """
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    found = simhash.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"))
    found = found.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row"))["_row"]
    groups = found.groupBy("component_id").agg(first.alias("first"), F.count("*").alias("n")).where("n > 1")
    gone = found.join(groups, "component_id").where("_row != first").select("_row")
    return rows.join(gone, "_row", "left_anti").select(docs.columns)


def drop_repeated_strings(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut strings of 100 bytes and more that an earlier document, or the same one before, already has."""
    found = suffix_dedup.repeated_strings(docs)
    left = F.when(F.col("repeated_spans").isNull(), F.col("text")).otherwise(suffix_dedup.remaining_text(F.col("text"), F.col("repeated_spans")))
    return _with_text(found, left).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put the kind of personal data in place of the data itself."""
    return _with_text(docs, pii.redacted(F.col("text"))).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and give every piece its place in a training sequence of its own language."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = docs.withColumn("lang", F.coalesce("lang", F.lit(langid.UNDETERMINED)))
    return packing.pack(packing.token_pieces(docs, vocabulary, by="lang"), by="lang")


STAGES = [
    ("identify languages", identify_languages),
    ("drop near duplicates", drop_near_duplicates),
    ("drop repeated strings", drop_repeated_strings),
    ("redact personal data", redact_personal_data),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
