"""Corpus pipeline: from raw documents to token ids ready for training.

Every stage is a function of (spark, docs, data_dir) that works on all documents its
predecessor kept. Results are stored between stages, so a lost executor repeats one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorscope.llm import byte_bpe, line_chunks, mixing, near_duplicates, quality_rules
from donorscope.llm.common import free_prefix, stored
from donorscope.llm.jobs import SOURCE_WEIGHTS, tokenizer_ranks
from donorscope.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality_rules.keep_good(docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut multi-line passages that stand earlier in the corpus; documents left without text go."""
    removed = free_prefix(docs) + "removed"
    cut = line_chunks.drop_repeated_lines(docs, removed)
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cut.where((F.col(removed) == 0) | (F.trim("text") != "")).drop(removed)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    return mixing.mix_documents(docs, SOURCE_WEIGHTS)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document (packed 32-bit integers), their number, and the text decoded from them."""
    ranks = tokenizer_ranks()
    decoded = byte_bpe.decode_documents(byte_bpe.encode_documents(docs, ranks), ranks)
    return decoded.select("doc_id", F.expr("octet_length(tokens) div 4").alias("n_tokens"), "tokens", F.decode("decoded", "UTF-8").alias("text"))


STAGES = [
    ("quality rules", keep_good_documents),
    ("line deduplication", cut_repeated_lines),
    ("near-duplicate removal", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, data_dir)
