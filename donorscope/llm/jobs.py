"""Corpus jobs: functions of (spark, data_dir) over the stored corpus tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscope.llm import (byte_bpe, collocations, licenses, line_chunks, middle_filling, mixing, near_duplicates, personal_data, quality_model,
                            quality_rules, vector_search)
from donorscope.llm import languages as lang_id
from donorscope.llm import repeated_passages as passages
from donorscope.operators.stats import small_side
from donorscope.sources.tables import read_table

#: Weights of the sources in name order, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def tokenizer_ranks(folder: str | None = None) -> bytes:
    """The multilingual vocabulary in ``folder`` (default: the folder that TOKENIZER_DIR names)."""
    return byte_bpe.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the weighted mix takes from each document, beside its source's target."""
    copies, targets = mixing.mix_sizes(read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS)
    sides = small_side(targets.select(F.col("source").alias("_source"), "source_size", "target"))
    return copies.join(sides, F.col("source").eqNullSafe(F.col("_source"))).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licenses.license_notices(read_table(spark, data_dir, "documents"))


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality_rules.quality_verdicts(read_table(spark, data_dir, "documents"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes decoded from them."""
    ranks = tokenizer_ranks()
    encoded = byte_bpe.encode_documents(read_table(spark, data_dir, "documents"), ranks)
    return byte_bpe.decode_documents(encoded, ranks).select(
        "doc_id", F.expr("octet_length(tokens) div 4").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents without the multi-line passages that stand earlier in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return line_chunks.drop_repeated_lines(docs)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group of near duplicates of every document, by shingles of two words."""
    return near_duplicates.duplicate_groups(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document loses when passages of 100 bytes that stand earlier are removed."""
    cut = passages.drop_repeated_passages(read_table(spark, data_dir, "documents"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return vector_search.nearest_vectors(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that a document is good and free of abuse, from its text, source and language."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels").select("doc_id", ((F.col("quality") == 1) & (F.col("toxic") == 0)).alias("good"))
    model, rate = quality_model.fit_document_model(docs.join(labels, "doc_id"))
    return quality_model.classify(docs.withColumnsRenamed({"source": "site", "lang": "section"}), model, rate)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, from its text, the language it declares and its source."""
    docs = read_table(spark, data_dir, "documents")
    languages, table = lang_id.fit_text_model(docs.select("text", F.col("lang").alias("language")))
    records = docs.select(F.col("doc_id").alias("id"), "text", F.col("lang").alias("declared"), F.lit(None).cast("string").alias("suffix"),
                          F.col("source").alias("host"))
    return lang_id.identify_languages(records, languages, table).withColumnRenamed("id", "doc_id")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page, from its text, the language its markup declares, its address suffix and host."""
    docs = read_table(spark, data_dir, "documents")
    languages, table = lang_id.fit_text_model(docs.select("text", F.col("lang").alias("language")))
    host = F.lower(F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([a-z]+)", 1))
    text = F.regexp_replace("html", r"(?is)<(script|style|nav)\b.*?</\1>|<!--.*?-->|<[^>]*>|&\w+;", " ")
    records = read_table(spark, data_dir, "pages").select(
        F.col("page_id").alias("id"), text.alias("text"), F.nullif(declared, F.lit("")).alias("declared"),
        F.nullif(F.regexp_extract(host, r"\.([a-z]+)$", 1), F.lit("")).alias("suffix"), F.nullif(host, F.lit("")).alias("host"))
    return lang_id.identify_languages(records, languages, table).withColumnRenamed("id", "page_id")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every document holds personal data: counts and a digest of the known forms, and all spans."""
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    known = F.col("known")
    counts = [F.size(F.array_compact(F.transform(known["kind"], lambda found: F.when(found == number, 1)))).cast("long").alias(f"n_{kind}")
              for number, kind in enumerate(personal_data.KINDS)]
    return personal_data.personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id", *counts, F.sha2(listed(known), 256).alias("base_sha256"), listed(F.array_sort(F.concat(known, "found"))).alias("spans"))


def middle_filling_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuts and form of every document rearranged for infilling, with digests of the result and of the text restored from it."""
    filled = middle_filling.fill_in_middle(read_table(spark, data_dir, "documents"))
    restored = middle_filling.restore_text(F.col("output"), F.col("form"))
    return filled.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                         F.sha2(restored, 256).alias("restored_sha256"))
