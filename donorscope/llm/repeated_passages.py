"""Removal of byte passages that repeat across a corpus, by bounded expansion on a Burrows-Wheeler transform.

A passage of ``length`` bytes is found by an anchor: the window of ``GRAM`` bytes in it with the
smallest hash, which is the same wherever the passage stands. Consecutive passages share
anchors, so a text is a row of segments. Segments whose anchor occurs once in the corpus cannot
repeat. Of equal segments all but the first are repeats throughout. What is left, different
segments with a common anchor, is brought together by the document that has the anchor first,
and there a Burrows-Wheeler transform finds the passages that they share. An anchor with more
different segments than one transform takes is settled by the hashes of its single passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from donorscope.llm.common import stored
from donorscope.llm.word_hashes import prefix_sums, range_hashes, text_slices
from donorscope.operators.stats import small_side
from donorscope.session import ship_package

LENGTH = 100
GRAM = 32
#: Bytes of contested text that one transform handles; a hub with more is split by anchor.
BUCKET_BYTES = 2_000_000
#: An anchor with more than this part of all rows is spread over as many tasks in joins.
FREQUENT = 500


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by doubling."""
    span = 1
    while 2 * span <= width:
        values, span = np.minimum(values[:-span], values[span:]), 2 * span
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def _segments(length: int):
    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """(anchor, content, doc_id, start, stop): bytes [start, stop) hold all passages with this anchor."""
        for batch in batches:
            ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            for row, data, starts in text_slices(batch.column("text")):
                if len(data) < length:
                    continue
                sums = prefix_sums(data)
                grams = range_hashes(sums, np.arange(len(data) - GRAM + 1), np.arange(GRAM, len(data) + 1))
                bits = np.uint64(max(len(data), 2).bit_length())
                least = _sliding_least((grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64), length - GRAM + 1)
                anchor = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
                passages = np.arange(len(anchor))
                doc = np.searchsorted(starts, passages, "right") - 1
                whole = passages + length <= starts[doc + 1]
                new = np.ones(len(anchor), bool)
                new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
                first = np.flatnonzero(new & whole)
                # A run ends where the next begins or where the document has no whole passage left.
                edges = np.concatenate([np.flatnonzero(new | ~whole), [len(anchor)]])
                stop = edges[np.searchsorted(edges, first, "right")] - 1 + length
                own = doc[first]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(grams[anchor[first]].view(np.int64)), pa.array(range_hashes(sums, first, stop).view(np.int64)),
                     pa.array(ids[row + own], pa.int64()), pa.array((first - starts[own]).astype(np.int32)), pa.array((stop - starts[own]).astype(np.int32))],
                    names=["anchor", "content", "doc_id", "start", "stop"])

    return segments


def _ascending(key: np.ndarray, key_bits: int) -> np.ndarray:
    """Places of the values of ``key`` in ascending order, equal ones by place."""
    bits = len(key).bit_length()
    if key_bits + bits > 64:
        return np.argsort(key, kind="stable").astype(np.int32)
    # Sorting values that carry their place is many times faster than sorting places.
    packed = np.sort((key << np.uint64(bits)) | np.arange(len(key), dtype=np.uint64))
    return (packed & np.uint64((1 << bits) - 1)).astype(np.int32)


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffix starts sorted by at least their first ``depth`` symbols (0 to 256), by prefix doubling."""
    n, known = len(symbols), 4
    padded = np.concatenate([symbols, np.zeros(known, symbols.dtype)]).astype(np.uint64)
    key, bits = np.zeros(n, np.uint64), n.bit_length()
    for k in range(known):
        key = (key << np.uint64(9)) | padded[k:k + n]
    order = _ascending(key, 9 * known)
    while known < depth:
        ordered = key[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]])).astype(np.uint64)
        after = np.zeros(n, np.uint64)
        after[:max(n - known, 0)] = rank[known:]
        key = (rank << np.uint64(bits)) | after
        order = _ascending(key, 2 * bits)
        known *= 2
    return order


def equal_prefix_classes(symbols: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For suffixes in sorted order, a number per class of equal prefixes of ``length`` symbols.

    ``symbols`` ends with its one 0. All suffixes start as one interval. Putting each character of the transform in front of
    an interval gives the intervals of the next length, so neighbours part at the first
    length where their prefixes differ. Those still together after ``length`` steps are equal.
    """
    transform = symbols[order - 1]
    came_from = np.argsort(transform, kind="stable").astype(np.int32)
    ordered = transform[came_from]
    parted = np.zeros(len(symbols), bool)
    parted[0] = True
    parted[1:] = ordered[1:] != ordered[:-1]
    together = np.flatnonzero(~parted)
    here, before = came_from[together], came_from[together - 1]
    for _ in range(length - 1):
        interval = np.cumsum(parted, dtype=np.int32)
        part = interval[here] != interval[before]
        if not part.any():
            break
        parted[together[part]] = True
        stay = ~part
        together, here, before = together[stay], here[stay], before[stay]
    return np.cumsum(parted, dtype=np.int64) - 1


def repeated_starts(text: np.ndarray, whole: np.ndarray, length: int) -> np.ndarray:
    """Starts in ``text`` of passages that also start earlier; only starts marked in ``whole`` count."""
    symbols = np.concatenate([text.astype(np.int16) + 1, [0]]).astype(np.int16)
    order = suffix_order(symbols, length)
    classes = equal_prefix_classes(symbols, order, length)
    counted = np.concatenate([whole, [False]])[order]
    order, classes = order[counted], classes[counted]
    if not len(order):
        return order
    heads = np.flatnonzero(np.concatenate([[True], classes[1:] != classes[:-1]]))
    first = np.minimum.reduceat(order, heads)
    sizes = np.diff(np.concatenate([heads, [len(order)]]))
    return np.sort(order[order != np.repeat(first, sizes)])


def _shared_passages(length: int):
    def shared(group: pa.Table) -> pa.Table:
        """Byte ranges, per document, of passages that stand earlier in the same group."""
        group = group.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        pieces = group.column("bytes").to_pylist()
        text = np.frombuffer(b"".join(pieces), np.uint8)
        sizes = np.array([len(x) for x in pieces], np.int64)
        ends = np.cumsum(sizes)
        whole = np.arange(len(text)) + length <= np.repeat(ends, sizes)
        starts = repeated_starts(text, whole, length)
        piece = np.searchsorted(ends, starts, "right")
        new = np.ones(len(starts), bool)
        new[1:] = (starts[1:] > starts[:-1] + length) | (piece[1:] != piece[:-1])
        last = np.flatnonzero(np.concatenate([new[1:], [True]])) if len(starts) else np.empty(0, np.int64)
        new = np.flatnonzero(new)
        shift = (group.column("start").to_numpy() - (ends - sizes))[piece[new]]
        return pa.table({"doc_id": group.column("doc_id").to_numpy()[piece[new]], "start": (starts[new] + shift).astype(np.int32),
                         "stop": (starts[last] + shift + length).astype(np.int32)})

    return shared


def _passages(length: int):
    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Two hashes, document and start of every passage of the given pieces of text."""
        for batch in batches:
            ids, offsets = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "start"))
            for row, data, starts in text_slices(batch.column("bytes")):
                begins = np.arange(max(len(data) - length + 1, 0))
                piece = np.searchsorted(starts, begins, "right") - 1
                whole = begins + length <= starts[piece + 1]
                begins, piece = begins[whole], piece[whole]
                sums = prefix_sums(data)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range_hashes(sums, begins, begins + length).view(np.int64)),
                     pa.array(range_hashes(sums, begins, begins + length // 2).view(np.int64)),
                     pa.array(ids[row + piece], pa.int64()), pa.array((begins - starts[piece] + offsets[row + piece]).astype(np.int32))],
                    names=["passage", "half", "doc_id", "start"])

    return passages


def _join_anchors(rows: DataFrame, anchors: DataFrame, how: str = "inner") -> DataFrame:
    """Join on the anchor with (anchor, n, ...), where n is the anchor's number of rows.

    Fewer than ``FREQUENT`` anchors can each have more than that part of all rows. They are
    broadcast, and each one's rows are dealt to many tasks.
    """
    total = anchors.agg(F.sum("n")).first()[0] or 0
    frequent = F.col("n") * FREQUENT > total
    few = F.broadcast(anchors.where(frequent).select("anchor", F.lit(FREQUENT).alias("turns")))
    turn = F.pmod(F.xxhash64(*rows.columns), F.coalesce("turns", F.lit(1))).cast("int")
    turns = F.sequence(F.lit(0), F.when(frequent, FREQUENT - 1).otherwise(0))
    return (rows.join(few, "anchor", "left").withColumn("turn", turn).drop("turns")
            .join(anchors.withColumn("turn", F.explode(turns)).drop("n"), ["anchor", "turn"], how).drop("turn"))


def _pieces(ranges: DataFrame, docs: DataFrame) -> DataFrame:
    """``ranges`` (doc_id, start, stop, ...) with their ``bytes`` instead of the stop."""
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    return ranges.join(texts, "doc_id").withColumn("bytes", F.expr("substring(text, start + 1, stop - start)")).drop("text", "stop")


def repeated_ranges(docs: DataFrame, length: int = LENGTH, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """(doc_id, start, stop): byte ranges covered by passages that also start earlier.

    Ranges of a document may overlap. Earlier means a smaller doc_id, or an earlier start in
    the same document.
    """
    ship_package(docs.sparkSession)
    segments = docs.select("doc_id", "text").mapInArrow(_segments(length), "anchor long, content long, doc_id long, start int, stop int")
    often = stored(segments.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "anchors")
    found = stored(_join_anchors(segments, often, "left_semi"), "segments")

    distinct = stored(found.groupBy("anchor", "content").agg(F.min(F.struct("doc_id", "start", "stop")).alias("first")), "distinct-segments")
    repeats = found.select("doc_id", "start", "stop").join(distinct.select("first.doc_id", "first.start"), ["doc_id", "start"], "left_anti")

    contested = stored(distinct.groupBy("anchor").agg(
        F.min("first.doc_id").alias("hub"), F.count(F.lit(1)).alias("n"), F.sum(F.col("first.stop") - F.col("first.start")).alias("bytes"))
        .where("n > 1"), "contested")
    total, largest = contested.agg(F.sum("bytes"), F.max("bytes")).first()
    buckets = max(1, -(-4 * (total or 0) // bucket_bytes))
    crowded = F.col("bytes") > bucket_bytes
    parts = (contested.where(~crowded).groupBy("hub").agg(F.sum("bytes").alias("bytes")).where(crowded)
             .select("hub", F.ceil(F.col("bytes") / bucket_bytes).alias("parts")))
    bucket = F.pmod(F.xxhash64("hub", F.pmod("anchor", F.coalesce("parts", F.lit(1)))), F.lit(buckets))
    placed = (_join_anchors(distinct, contested.where(~crowded).select("anchor", "n", "hub")).join(small_side(parts), "hub", "left")
              .select(bucket.alias("bucket"), "first.*").distinct())
    reach = Window.partitionBy("bucket", "doc_id").orderBy("start", "stop")
    placed = placed.withColumn("apart", (F.col("start") > F.coalesce(F.max("stop").over(reach.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))).cast("int"))
    regions = (placed.withColumn("region", F.sum("apart").over(reach)).groupBy("bucket", "doc_id", "region")
               .agg(F.min("start").alias("start"), F.max("stop").alias("stop")).drop("region"))
    repeats = repeats.unionByName(_pieces(regions, docs).groupBy("bucket").applyInArrow(_shared_passages(length), "doc_id long, start int, stop int"))
    if (largest or 0) <= bucket_bytes:
        return repeats
    pieces = _pieces(_join_anchors(distinct, contested.where(crowded).select("anchor", "n")).select("first.*"), docs)
    passages = stored(pieces.select("doc_id", "start", "bytes").mapInArrow(_passages(length), "passage long, half long, doc_id long, start int"), "passages")
    first = passages.groupBy("passage", "half").agg(F.min(F.struct("doc_id", "start")).alias("first")).select("first.*")
    return repeats.unionByName(passages.select("doc_id", "start", (F.col("start") + length).alias("stop")).join(first, ["doc_id", "start"], "left_anti"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, spans, kept = [], [], []
        for text, starts, stops in zip(*(batch.column(c).to_pylist() for c in ("text", "starts", "stops"))):
            edge = np.zeros(len(text) + 1, np.int32)
            np.add.at(edge, np.array(starts or [], np.int64), 1)
            np.add.at(edge, np.array(stops or [], np.int64), -1)
            gone = np.cumsum(edge)[:-1] > 0
            counts.append(int(gone.sum()))
            spans.append(int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(gone) else 0)
            kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes() if counts[-1] else text)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(t) for t in batch.column("text").to_pylist()], pa.int64()),
                                          pa.array(counts, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def drop_repeated_passages(docs: DataFrame, length: int = LENGTH, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept): every text without its repeated bytes.

    ``kept`` has the remaining bytes, which may begin or end within a character. NULL texts
    count as empty; texts under ``length`` bytes lose nothing. doc_id must be unique, and rows
    without one are left out; an empty table gives none.
    """
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = repeated_ranges(docs, length, bucket_bytes).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(ranges, "doc_id", "left")
    return texts.select("doc_id", "text", F.col("ranges.start").alias("starts"), F.col("ranges.stop").alias("stops")).mapInArrow(
        _cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
