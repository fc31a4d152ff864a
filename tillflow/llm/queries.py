"""The corpus operators applied to the tables of a folder.

Each function takes ``(spark, folder)``, runs one operator over a whole
table with production settings and returns its decisions with digests of
the texts and ids it produced.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillflow.llm import collocations, context_tree, langid, packing, phrase_dedup, pii, quality, simhash, suffix_dedup, topk, warc
from tillflow.llm.bpe import ByteBpe
from tillflow.llm.passages import covered_symbols
from tillflow.llm.tables import table, text_or_empty


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents, with digests of the ids and of the bytes they decode to."""
    bpe = ByteBpe(spark, _tokenizer("byte_bpe_50k.tiktoken"))
    ids = table(spark, folder, "documents").select("doc_id", bpe.encode(text_or_empty()).alias("ids"))
    return ids.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(bpe.decode(F.col("ids")), 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 4096 tokens."""
    pieces = packing.token_pieces(table(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"))
    return packing.pack(pieces).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def largest_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every twentieth vector."""
    vectors = topk.integer_vectors(table(spark, folder, "embeddings").select("vec_id", "embedding"), "embedding")
    return topk.top_inner_products(vectors, F.col("vec_id") % 20 == 0, 20, "vec_id", "embedding")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written to web archives, as the archives' reader finds them."""
    pages = warc.with_revisits(table(spark, folder, "pages"))
    archives = warc.write_archives(pages, warc.archive_folder(spark))
    return warc.read_archives(archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of two thirds of them."""
    docs = table(spark, folder, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))
    model = langid.fit(docs.where(~F.col("held_out")))
    found = docs.select("doc_id", "held_out", model.predict(F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's fingerprint and the smallest document of its near-duplicate group."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"), "component_id")


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds personal data, and how much of each kind that has a pattern."""
    docs = table(spark, folder, "documents").select("doc_id", pii.personal_data(text_or_empty()).alias("found"))
    of = lambda *kinds: F.filter("found", lambda span: span.kind.isin(*kinds))
    return docs.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in pii.PATTERN_KINDS),
        F.sha2(pii.span_list(of(*pii.PATTERN_KINDS)), 256).alias("base_sha256"),
        pii.span_list(F.col("found")).alias("spans"),
    )


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and the quality verdict of every document."""
    found = quality.with_verdict(quality.measures(table(spark, folder, "documents")))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "char_distance", "word_distance",
    )


def without_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 100-byte strings that also start earlier."""
    found = suffix_dedup.repeated_strings(table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        covered_symbols(F.col("repeated_spans")).alias("n_removed"),
        F.when(F.col("repeated_spans").isNull(), 0).otherwise(F.size("repeated_spans")).cast("long").alias("n_spans"),
        F.sha2(suffix_dedup.remaining(F.col("text"), F.col("repeated_spans")), 256).alias("kept_sha256"),
    )


def without_repeated_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 20-word windows that also start earlier."""
    found = phrase_dedup.repeated_phrases(table(spark, folder, "documents").select("doc_id", "text"))
    found = found.withColumn("left", phrase_dedup.remaining(F.col("text"), F.col("repeated_spans")))
    return found.select(
        "doc_id",
        "left.n_words",
        covered_symbols(F.col("repeated_spans")).alias("n_removed"),
        F.sha2("left.kept", 256).alias("kept_sha256"),
    )


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is under models learned from six sevenths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    found = context_tree.score_texts(table(spark, folder, "documents"), ~held_out)
    return found.select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "n_tokens", "n_known", "train_tokens",
        F.col("word_score").alias("base_score"), "score", context_tree.code_length(found).alias("bits_per_byte"),
    )


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 most strongly bound phrases of two or three words in every language."""
    return collocations.collocations(table(spark, folder, "documents"))
