"""Removal of multi-line passages that repeat across a corpus.

A passage is a run of lines of which two or more hold words, with ``min_words`` words in all.
From every line with words the shortest such run that begins there and the shortest that ends
there are looked up. Together they cover each longer passage to its last line, and as they depend
on nothing around them, a copy is found wherever it stands. Of equal runs the first stays.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorscope.llm.common import free_prefix, stored
from donorscope.llm.word_hashes import text_slices, word_begins
from donorscope.session import ship_package

MIN_WORDS = 10
DIGEST_BYTES = 20


def shortest_runs(data: np.ndarray, starts: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, begin, end): the byte ranges of the shortest passages from and up to every line with words."""
    breaks = np.flatnonzero(data == 10)
    begins, ends = np.sort(np.concatenate([starts[:-1], breaks + 1])), np.sort(np.concatenate([breaks, starts[1:]]))
    n_lines = np.diff(np.searchsorted(breaks, starts)) + 1
    text = np.repeat(np.arange(len(n_lines)), n_lines)
    last = np.cumsum(n_lines)[text] - 1
    first = last - n_lines[text] + 1
    words = np.concatenate([[0], np.cumsum(word_begins(data, starts))])
    before, after = words[begins], words[ends]
    filled = after > before
    filled_after = np.cumsum(filled)
    filled_before = filled_after - filled
    to = np.maximum(np.searchsorted(after, before + min_words), np.searchsorted(filled_after, filled_before + 2))
    since = np.minimum(np.searchsorted(before, after - min_words, "right"), np.searchsorted(filled_before, filled_after - 2, "right")) - 1
    line = np.arange(len(text))
    runs = np.concatenate([np.stack([line, to], 1)[filled & (to <= last)], np.stack([since, line], 1)[filled & (since >= first)]])
    runs = np.unique(runs[:, 0] * len(text) + runs[:, 1])
    one, other = runs // max(len(text), 1), runs % max(len(text), 1)
    return text[one], begins[one], ends[other]


def _find_runs(min_words: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Place and digest of every shortest passage."""
        for batch in batches:
            rows, ids = batch.column("row").to_numpy(), batch.column("doc_id")
            for row, data, starts in text_slices(batch.column("text")):
                text, begins, ends = shortest_runs(data, starts, min_words)
                whole = data.tobytes()
                digests = [hashlib.blake2b(whole[a:b], digest_size=DIGEST_BYTES).digest() for a, b in zip(begins.tolist(), ends.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(row + text)), pa.array(rows[row + text]), pa.array((begins - starts[text]).astype(np.int32)),
                     pa.array((ends - starts[text]).astype(np.int32)), pa.array(digests, pa.binary())], names=["doc_id", "row", "begin", "end", "digest"])

    return find


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(row, runs): byte ranges of the passages that also stand earlier, of (row, doc_id, text).

    Passages are equal when their cryptographic digests are, which no two different texts are
    known to share. One that overlaps the first of its kind, as in a line repeated three
    times, is no second passage.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    runs = stored(docs.select("row", "doc_id", "text").mapInArrow(
        _find_runs(min_words), f"doc_id {kind}, row long, begin int, end int, digest binary"), "line-runs")
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row", "begin", "end")
    first = runs.groupBy("digest").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "digest", F.col("first.row").alias("first_row"), F.col("first.end").alias("first_end"))
    return (runs.select("row", "begin", "end", "digest").join(first, "digest").where("row != first_row or begin > first_end")
            .groupBy("row").agg(F.collect_list(F.struct("begin", "end")).alias("runs")))


def _without_runs(texts: pd.Series, runs: pd.Series) -> pd.DataFrame:
    """Each text without the lines in its runs, and their number; NULL for a NULL text."""
    out = []
    for text, cuts in zip(texts, runs):
        if text is None:
            out.append((None, None))
            continue
        data, kept, done, lines = text.encode() + b"\n", [], 0, 0
        # The line break after a run goes with it.
        for begin, end in [*sorted((cut["begin"], cut["end"] + 1) for cut in cuts), (len(data), len(data))]:
            between = data[done:max(begin, done)]
            if between.isspace():
                lines += between.count(b"\n")
            else:
                kept.append(between)
            lines += data.count(b"\n", max(begin, done), end)
            done = max(done, end)
        out.append((b"".join(kept)[:-1].decode(), lines))
    return pd.DataFrame(out, columns=["text", "n_lines"])


def drop_repeated_lines(docs: DataFrame, removed_name: str = "n_removed_lines", min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the multi-line passages that stand earlier, and the number of lines cut.

    The order is that of doc_id, rows without one coming last, then of the place in the text.
    Rows that share a doc_id, or have none, are documents of their own. Single lines and
    passages under ``min_words`` words always stay. Lines without words go if they stand between
    two removed passages, or between one and an end of the text. NULL texts stay NULL and empty ones empty.
    An existing column called ``removed_name`` is replaced; all others are kept.
    """
    ship_package(docs.sparkSession)
    p = free_prefix(docs)
    # Row numbers can differ when a table is computed again, so they are stored with it.
    numbered = stored(docs.withColumn(p + "row", F.monotonically_increasing_id()), "numbered-rows")
    found = repeated_runs(numbered.select(F.col(p + "row").alias("row"), "doc_id", "text"), min_words).toDF(p + "row", p + "runs")
    joined = numbered.join(found, p + "row", "left")
    hit = F.col(p + "runs").isNotNull()
    without_runs = F.pandas_udf(_without_runs, "text string, n_lines long")
    cut = joined.withColumn(p + "cut", without_runs(F.when(hit, F.col("text")), F.col(p + "runs")))
    return cut.select(*(F.when(hit, F.col(p + "cut.text")).otherwise(F.col("text")).alias(c) if c == "text" else F.col(f"`{c}`")
                        for c in docs.columns if c != removed_name),
                      F.coalesce(F.col(p + "cut.n_lines"), F.lit(0).cast("long")).alias(removed_name))
