"""Mixing sources to target weights by pivotal (dependent) rounding.

Each source gets a target number of words. Its documents are then taken target / size times
on average: the whole part always, the rest as a probability. Pairs of documents pass that
probability on to each other, measured in words, until one of the two is settled. A source's
expected words never change on the way, so it ends within one document of its target.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorscope.llm.common import filled_text, free_prefix, stored, word_count
from donorscope.operators.stats import small_side
from donorscope.session import ship_package

#: Documents that one task settles among themselves before passing on what is left.
GROUP_DOCS = 4096
#: Share of a group's words from which a document is settled against the whole group.
LARGE = 0.02
UNITS = "doc_id long, source string, size long, copies long, open double"


def mixing_targets(sources: DataFrame, max_repeats: float = 3.0) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): shares of the total size by weight.

    A target stops at ``max_repeats`` times its source's size; what is over is shared again
    among the others by weight. ``level`` is the size per unit of weight: it only rises from
    round to round, and the search ends when no further source reaches its stop. Each round
    is one aggregate over a row per source.
    """
    stop = F.col("source_size") * F.lit(float(max_repeats))
    level, capped = 0.0, -1
    while True:
        full = F.col("weight") * F.lit(level) >= stop
        row = sources.agg(F.sum("source_size").alias("total"), F.count_if(full).alias("capped"),
                          F.sum(F.when(full, stop)).alias("given"), F.sum(F.when(~full, F.col("weight"))).alias("weight")).first()
        if row["capped"] == capped or not row["weight"]:
            break
        capped = row["capped"]
        level = (row["total"] - (row["given"] or 0.0)) / row["weight"]
    return sources.withColumn("target", F.least(F.col("weight") * F.lit(level), stop))


def _settle_large(p: np.ndarray, size: np.ndarray, coin: np.ndarray) -> int:
    """Settle the documents that hold over ``LARGE`` of a group's words, each against all others at once.

    ``size`` is in falling order and ``p`` the same for all, which it stays for the rest, so
    each document keeps its chance. Returns how many were settled.
    """
    for k in range(len(p) - 1):
        rest = slice(k + 1, None)
        words = size[rest].sum()
        give, take = (1 - p[k]) * size[k] / (p[k + 1] * words), p[k] * size[k] / ((1 - p[k + 1]) * words)
        if size[k] <= LARGE * words or max(give, take) >= 1:
            return k
        up = coin[k] < p[k]
        p[rest] += -p[rest] * give if up else (1 - p[rest]) * take
        p[k] = float(up)
    return 0


def _settle(first: bool, last: bool):
    def settle(group: pd.DataFrame) -> pd.DataFrame:
        """Pair the documents, large ones first so that what stays open is small; at most one does (none in the last round)."""
        group = group.sort_values(["size", "turn", "doc_id"], ascending=False, kind="stable")
        p, size, coin = (group[c].to_numpy(dtype=np.float64).copy() for c in ("open", "size", "coin"))
        held = -1
        for k in range(_settle_large(p, size, coin) if first else 0, len(p)):
            if held < 0:
                held = k
                continue
            up = min((1 - p[held]) * size[held], p[k] * size[k])
            down = min(p[held] * size[held], (1 - p[k]) * size[k])
            words = up if coin[k] * (up + down) < down else -down
            p[held] += words / size[held]
            p[k] -= words / size[k]
            for i in (held, k):
                if p[i] < 1e-9 or p[i] > 1 - 1e-9:
                    p[i] = round(p[i])
            held = next((i for i in (held, k) if 0 < p[i] < 1), -1)
        if last and held >= 0:
            p[held] = float(coin[held] < p[held])
        group["copies"] = group["copies"] + (p == 1)
        group["open"] = np.where(p == 1, 0.0, p)
        return group[["doc_id", "source", "size", "copies", "open"]]

    return settle


def choose_copies(sized: DataFrame, targets: DataFrame, seed: int = 17) -> DataFrame:
    """How often to take each document: (doc_id, source, size, copies).

    ``sized`` has doc_id, source and size; ``targets`` has source, source_size, n_docs and
    target. Groups of about ``GROUP_DOCS`` documents of a source are settled first, then what
    each leaves open is grouped again, until one group per source is left: a reduction tree
    whose depth is the logarithm of the largest source. Random choices are hashes of doc_id
    and seed, so a rerun, or a task run again, makes the same ones. Documents without words
    are settled at once.
    """
    spark = sized.sparkSession
    ship_package(spark)
    share = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    sides = small_side(targets.select(F.col("source").alias("_source"), "n_docs", share.alias("share")))
    units = sized.select("doc_id", "source", F.col("size").cast("long").alias("size")).join(
        sides, F.col("source").eqNullSafe(F.col("_source")))
    rest = F.col("share") - F.floor("share")
    units = units.select("doc_id", "source", "size", "n_docs", F.floor("share").cast("long").alias("copies"),
                         F.when((F.col("size") > 0) & (rest > 1e-9), rest).otherwise(0.0).alias("open"))
    n = targets.agg(F.max("n_docs")).first()[0] or 0
    settled, reach = units.where("open = 0").select("doc_id", "source", "size", "copies"), GROUP_DOCS
    units = units.where("open > 0")
    while True:
        last = n <= reach
        hashed = lambda salt: F.pmod(F.xxhash64("doc_id", F.lit(seed), F.lit(reach), F.lit(salt)), F.lit(2**52)) / 2.0**52
        groups = F.floor(hashed("group") * F.ceil(F.col("n_docs") / reach)).alias("_group")
        done = stored(units.withColumns({"turn": hashed("turn"), "coin": hashed("coin")})
                      .groupBy("source", groups).applyInPandas(_settle(reach == GROUP_DOCS, last), UNITS), "mixing")
        settled = settled.unionByName(done.where("open = 0").select("doc_id", "source", "size", "copies"))
        if last:
            return settled
        units = done.where("open > 0").join(sides.select("_source", "n_docs"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
        reach *= GROUP_DOCS


def _numbered(parts: Iterator) -> Iterator[tuple]:
    for row, rank in parts:
        yield (row["source"], row["source_size"], row["n_docs"], rank)


def weighted_sources(sized: DataFrame, weights: tuple[float, ...]) -> DataFrame:
    """Per source its size, number of documents and weight, the weights repeating in source order.

    Sources are ordered by code point, NULL last; ranks are counted partition by partition.
    """
    sources = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs")), "sources")
    ranked = sources.orderBy(F.col("source").asc_nulls_last()).rdd.zipWithIndex().mapPartitions(_numbered)
    weight = F.array(*(F.lit(float(w)) for w in weights))[(F.col("rank") % len(weights)).cast("int")]
    table = sized.sparkSession.createDataFrame(ranked, "source string, source_size long, n_docs long, rank long")
    return stored(table.withColumn("weight", weight).drop("rank"), "source-weights")


def mix_sizes(docs: DataFrame, weights: tuple[float, ...], max_repeats: float = 3.0) -> tuple[DataFrame, DataFrame]:
    """(doc_id, source, size, copies) of every document, and the table of targets."""
    ship_package(docs.sparkSession)
    sized = stored(docs.select("doc_id", "source", word_count(filled_text()).alias("size")), "sizes")
    targets = mixing_targets(weighted_sources(sized, weights), max_repeats)
    return choose_copies(sized, targets), targets


def mix_documents(docs: DataFrame, weights: tuple[float, ...], max_repeats: float = 3.0) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with its own columns.

    Rows that share doc_id and source are taken alike, as often as the first of them; rows
    with NULL doc_id count as one such group. NULL is a source of its own. Documents without
    words are taken as often as their source's whole share. An empty table stays empty.
    """
    p = free_prefix(docs)
    copies, _ = mix_sizes(docs, weights, max_repeats)
    once = copies.groupBy(F.col("doc_id").alias(p + "id"), F.col("source").alias(p + "source")).agg(F.max("copies").alias(p + "copies"))
    joined = docs.join(once, F.col("doc_id").eqNullSafe(F.col(p + "id")) & F.col("source").eqNullSafe(F.col(p + "source")))
    repeated = joined.where(F.col(p + "copies") > 0).withColumn(p + "copy", F.explode(F.sequence(F.lit(1), F.col(p + "copies"))))
    return repeated.select(*(F.col(f"`{c}`") for c in docs.columns))
