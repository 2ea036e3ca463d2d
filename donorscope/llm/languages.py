"""Language identification by fusing evidence of the text with evidence of where it stands.

A byte-trigram model gives each text a likelihood per language. How often texts of a language
declare it, stand under an address suffix or at a host is learned from all records by grouped
aggregation, hosts being smoothed towards their suffix and suffixes towards the whole. Bayes'
rule combines the four, so a short text follows its site and a long one speaks for itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorscope.llm.common import stored
from donorscope.llm.word_hashes import text_slices
from donorscope.session import ship_package

BUCKETS = 1 << 14
#: Trigrams of a text that count in full; longer texts weigh no more, as their trigrams repeat.
FULL_WEIGHT = 200
#: Records that a host's, and a suffix's, parent counts for.
HOST_STRENGTH, SUFFIX_STRENGTH = 10.0, 50.0
_FOLD = np.arange(256, dtype=np.uint32)
_FOLD[65:91] += 32
_FOLD[[9, 10, 11, 12, 13]] = 32


def trigram_buckets(data: np.ndarray) -> np.ndarray:
    """Bucket of the trigram that begins at each byte but the last two."""
    b = _FOLD[data]
    return ((b[:-2] * np.uint32(0x9E3779B1) + b[1:-1] * np.uint32(0x85EBCA77) + b[2:] * np.uint32(0xC2B2AE3D)) >> np.uint32(18)).astype(np.int64)


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        labels = batch.column("language").to_pylist()
        for row, data, starts in text_slices(batch.column("text")):
            for i, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
                if b - a > 2:
                    seen = np.bincount(trigram_buckets(data[a:b]), minlength=BUCKETS)
                    counts[labels[row + i]] = counts.get(labels[row + i], 0) + seen
    for label, seen in counts.items():
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array([label] * len(used)), pa.array(used.astype(np.int32)), pa.array(seen[used])],
                                         names=["language", "bucket", "n"])


def fit_text_model(labelled: DataFrame, rows_per_language: int = 5_000) -> tuple[list[str], np.ndarray]:
    """Languages and their log trigram probabilities, one row per bucket, from (text, language).

    Every language that labels a text is kept. Each learns from at most about
    ``rows_per_language`` of its texts, picked by hash, so that rare ones keep all of theirs.
    Without any label there are no languages.
    """
    spark = labelled.sparkSession
    ship_package(spark)
    labelled = labelled.where("language is not null and text is not null").select("text", "language")
    counts = {row["language"]: row["count"] for row in labelled.groupBy("language").count().collect()}
    languages = sorted(counts)
    if not languages:
        return [], np.zeros((BUCKETS, 0))
    shares = spark.createDataFrame([(x, min(1_000_000, rows_per_language * 1_000_000 // counts[x] + 1)) for x in languages], "language string, share int")
    picked = labelled.join(F.broadcast(shares), "language").where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < F.col("share")).select("text", "language")
    rows = picked.mapInArrow(_count_trigrams, "language string, bucket int, n long").groupBy("language", "bucket").agg(F.sum("n").alias("n")).toPandas()
    table = np.full((BUCKETS, len(languages)), 0.5)
    place = {x: i for i, x in enumerate(languages)}
    table[rows["bucket"].to_numpy(int), [place[x] for x in rows["language"]]] += rows["n"].to_numpy(float)
    return languages, np.log(table / table.sum(axis=0))


def _text_evidence(table: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Log-likelihood of each text per language, long texts scaled to FULL_WEIGHT trigrams."""
        for batch in batches:
            out = []
            for _, data, starts in text_slices(batch.column("text")):
                for a, b in zip(starts[:-1], starts[1:]):
                    total = np.zeros(table.shape[1])
                    for k in range(a, b - 2, 1 << 20):
                        seen = np.bincount(trigram_buckets(data[k:min(k + (1 << 20) + 2, b)]), minlength=BUCKETS)
                        used = np.flatnonzero(seen)
                        total += seen[used] @ table[used]
                    total *= min(1.0, FULL_WEIGHT / max(b - a - 2, 1))
                    out.append((total - total.max()).tolist())
            keep = [batch.column(c) for c in ("id", "declared", "suffix", "host")]
            yield pa.RecordBatch.from_arrays([*keep, pa.array(out, pa.list_(pa.float64()))], names=["id", "declared", "suffix", "host", "text_evidence"])

    return score


def identify_languages(records: DataFrame, languages: list[str], table: np.ndarray) -> DataFrame:
    """(id, language, probability, declared) of records (id, text, declared, suffix, host).

    ``declared`` is the language that the record states, ``suffix`` and ``host`` say where it
    stands; any may be NULL and then adds nothing. A record without text or any other
    evidence gets the most frequent language. Ties go to the greater code. Repeated rows are
    scored alike, one by one; an empty table gives none. Without ``languages`` all get NULL.
    """
    if not languages:
        return records.select(F.col("id").cast("long").alias("id"), F.lit(None).cast("string").alias("language"),
                              F.lit(None).cast("double").alias("probability"), "declared")
    ship_package(records.sparkSession)
    size = range(len(languages))
    scored = stored(records.select(F.col("id").cast("long").alias("id"), "text", "declared", "suffix", "host").mapInArrow(
        _text_evidence(table), "id long, declared string, suffix string, host string, text_evidence array<double>"), "text-evidence")
    weights = F.transform("text_evidence", lambda x: F.exp(x))
    soft = scored.withColumn("weights", weights).withColumn(
        "soft", F.transform("weights", lambda x: x / F.aggregate("weights", F.lit(0.0), lambda s, y: s + y))).drop("weights")

    def sums(keys: list[str]) -> DataFrame:
        return soft.groupBy(*keys).agg(F.array(*(F.sum(F.col("soft")[i]) for i in size)).alias("sums"), F.count(F.lit(1)).alias("n"))

    whole = sums([]).first()
    totals = [x or 0.0 for x in whole["sums"]]
    overall = [(x + 1.0) / (sum(totals) + len(languages)) for x in totals]
    stated = sums(["declared"]).where("declared is not null")
    kinds = stated.count()
    stated = stated.select(F.col("declared").alias("_declared"), F.array(*(
        F.log((F.col("sums")[i] + 0.5) / (totals[i] + 0.5 * (kinds + 1))) for i in size)).alias("stated"))
    suffixes = sums(["suffix"]).where("suffix is not null").select(F.col("suffix").alias("_suffix"), F.array(*(
        (F.col("sums")[i] + SUFFIX_STRENGTH * overall[i]) / (F.col("n") + SUFFIX_STRENGTH) for i in size)).alias("by_suffix"))
    hosts = sums(["host"]).where("host is not null").select(F.col("host").alias("_host"), F.col("sums").alias("host_sums"), F.col("n").alias("host_n"))

    joined = (soft.join(stated, F.col("declared") == F.col("_declared"), "left").join(suffixes, F.col("suffix") == F.col("_suffix"), "left")
              .join(hosts, F.col("host") == F.col("_host"), "left"))

    def posterior(i: int) -> Column:
        parent = F.coalesce(F.col("by_suffix")[i], F.lit(overall[i]))
        # The host's other records only, so that a text doesn't count twice.
        others = F.greatest(F.coalesce(F.col("host_sums")[i] - F.col("soft")[i], F.lit(0.0)), F.lit(0.0))
        prior = (others + HOST_STRENGTH * parent) / (F.coalesce(F.col("host_n") - 1, F.lit(0)) + HOST_STRENGTH)
        return F.col("text_evidence")[i] + F.coalesce(F.col("stated")[i], F.lit(0.0)) + F.log(prior)

    ranked = joined.withColumn("all", F.array(*(F.struct(posterior(i).alias("score"), F.lit(languages[i]).alias("language")) for i in size)))
    best = ranked.withColumn("best", F.array_max("all"))
    spread = F.aggregate("all", F.lit(0.0), lambda s, x: s + F.exp(x["score"] - F.col("best.score")))
    return best.select("id", F.col("best.language").alias("language"), (1 / spread).alias("probability"), "declared")
