"""Personal data in texts: fixed patterns first, then identifiers that stand where known ones do.

E-mail addresses, IP addresses, card and phone numbers have a known form. They are the seeds: the
two words before a seed are a lexical pattern ("call me at"), and whatever follows the same words
elsewhere stands in the pattern's slot. Spark scores patterns and the identifiers in their slots in
turns: a pattern is as good as the share of its slots that hold identifiers of one kind, and an
identifier is as good as its best pattern, which then counts in its other patterns. Identifiers of
unknown form in the slots of good patterns, such as a local phone number, are personal data too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from donorscope.llm.common import filled_text, stored
from donorscope.llm.word_hashes import lower_range_hashes, sequence_hashes, text_slices, word_ranges
from donorscope.operators.stats import small_side
from donorscope.session import ship_package

KINDS = ("email", "ip", "card", "phone")
#: A pattern must be at least this good, which takes four different identifiers and no other word.
GOOD = 0.8
#: Digits that make a word of unknown form an identifier.
MIN_DIGITS = 4
ROUNDS = 3
#: Patterns whose other words a task counts before it passes the counts on.
HELD_PATTERNS = 1 << 18
#: Bits of the map of patterns (1 MB).
MAP_BITS = 23
_LOCAL_PART = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: Numbers of all kinds lie in runs of these characters.
_NUMBER_AREA = re.compile(r"[0-9+][0-9\x20().+-]{6,}")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_EDGES = b".,;:!?\"'()[]{}<>"

SPANS = "array<struct<kind:int,start:int,end:int>>"
_SLOTS = "pattern bigint, item bigint, kind int, n bigint, owner bigint, start int, end int"


def _is_card(text: str) -> bool:
    digits = [int(c) for c in reversed(text) if c.isdigit()]
    doubled = (sum(divmod(2 * d, 10)) for d in digits[1::2])
    return 13 <= len(digits) <= 19 and (sum(digits[::2]) + sum(doubled)) % 10 == 0


def _is_ip(text: str) -> bool:
    parts = [part.lstrip("0") for part in text.split(".")]
    return all(len(part) <= 3 and int(part or 0) <= 255 for part in parts)


def _is_phone(text: str) -> bool:
    return 9 <= sum(c.isdigit() for c in text) <= 15


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, start, end) of the personal data of known form, in order of kind and place.

    Matches of a kind are leftmost and don't overlap; one that fails its check is dropped whole.
    The time is linear in the text, also for long runs of digits or letters.
    """
    spans, at, free = [], text.find("@"), 0
    while at >= 0:
        domain = _DOMAIN.match(text, at + 1)
        start = free + len(text[free:at].rstrip(_LOCAL_PART))
        free = at + 1
        if domain and start < at:
            spans.append((0, start, domain.end()))
            free = domain.end()
        at = text.find("@", free)
    numbers = []
    for area in _NUMBER_AREA.finditer(text):
        for kind, pattern, check in ((1, _IP, _is_ip), (2, _CARD, _is_card), (3, _PHONE, _is_phone)):
            numbers += [(kind, m.start(), m.end()) for m in pattern.finditer(text, *area.span()) if check(m[0])]
    return spans + sorted(numbers)


class Run(NamedTuple):
    """Some texts as bytes with their words; ``patterns`` has the hash of the two words before each word, 0 for none."""

    row: int
    data: np.ndarray
    starts: np.ndarray
    spans: list[list[tuple[int, int, int]]]
    begins: np.ndarray
    ends: np.ndarray
    patterns: np.ndarray
    chars: np.ndarray

    def word_at(self, text: int, char: int) -> int:
        """The word that holds a character of a text."""
        byte = np.searchsorted(self.chars, self.chars[self.starts[text]] + char, "right") - 1
        return int(np.searchsorted(self.begins, byte, "right")) - 1


def _runs(column: pa.Array) -> Iterator[Run]:
    for row, data, starts in text_slices(column):
        texts = column.slice(row, len(starts) - 1).to_pylist()
        begins, ends = word_ranges(data, starts)
        hashes = lower_range_hashes(data, begins, ends)
        patterns = np.zeros(len(begins), np.uint64)
        owner = np.searchsorted(starts, begins, "right")
        before = sequence_hashes([hashes[:-2], hashes[1:-1]]) if len(begins) > 2 else hashes[:0]
        patterns[2:] = np.where(owner[:-2] == owner[2:], before, np.uint64(0)) if len(begins) > 2 else patterns[2:]
        chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        yield Run(row, data, starts, [known_spans(text or "") for text in texts], begins, ends, patterns, chars)


def _item(data: bytes) -> int:
    return int.from_bytes(blake2b(data.strip(_EDGES).lower(), digest_size=8).digest(), "little", signed=True)


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every text's known spans, with the patterns before them."""
    span = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int32()), ("end", pa.int32())]))
    for batch in batches:
        for run in _runs(batch.column("text")):
            words = [{run.word_at(i, start) for _, start, _ in spans} for i, spans in enumerate(run.spans)]
            found = [[p for p in run.patterns[list(w)].view(np.int64).tolist() if p] if w else [] for w in words]
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in own] for own in run.spans]
            part = batch.slice(run.row, len(spans))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("owner"), pa.array(spans, span), pa.array(found, pa.list_(pa.int64()))],
                                             names=["doc_id", "owner", "known", "patterns"])


def _place(patterns: np.ndarray) -> np.ndarray:
    return (patterns >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def pattern_map(patterns: DataFrame) -> np.ndarray:
    """A bitmap of the patterns that stand before a seed: at most 2^17 numbers reach the driver."""
    place = patterns.select(F.shiftrightunsigned("pattern", 64 - MAP_BITS).alias("place"))
    found = place.groupBy(F.shiftright("place", 6).alias("slot")).agg(F.expr("bit_or(shiftleft(1L, cast(place & 63 as int)))").alias("bits")).toArrow()
    bits = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    bits[found.column("slot").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return bits


def _slots(bits: np.ndarray):
    """What stands in the slots of the patterns in a bitmap: identifiers one by one, other words as numbers."""

    types = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int32(), pa.int32())

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * len(types)
        return pa.RecordBatch.from_arrays([pa.array(list(c), t) for c, t in zip(columns, types)],
                                          names=["pattern", "item", "kind", "n", "owner", "start", "end"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        others: Counter[int] = Counter()
        for batch in batches:
            owners = batch.column("owner").to_pylist()
            for run in _runs(batch.column("text")):
                place = _place(run.patterns)
                hit = (run.patterns != 0) & ((bits[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1)
                rows, known = [], np.zeros(len(hit), bool)
                for i, spans in enumerate(run.spans):
                    for kind, start, end in spans:
                        first, last = run.word_at(i, start), run.word_at(i, end - 1)
                        if hit[first]:
                            begin, stop = np.searchsorted(run.chars, run.chars[run.starts[i]] + np.array([start, end]), "right") - 1
                            rows.append((run.patterns[first].view(np.int64), _item(run.data[begin:stop].tobytes()), kind, 1, None, None, None))
                        known[first:last + 1] = True
                digits = np.concatenate([[0], np.cumsum((run.data >= 48) & (run.data <= 57))])
                unknown = np.flatnonzero(hit & ~known & (digits[run.ends] - digits[run.begins] >= MIN_DIGITS))
                texts = np.searchsorted(run.starts, run.begins[unknown], "right") - 1
                for word, i in zip(unknown.tolist(), texts.tolist()):
                    piece = run.data[run.begins[word]:run.ends[word]].tobytes()
                    begin = run.begins[word] + len(piece) - len(piece.lstrip(_EDGES))
                    end = run.begins[word] + len(piece.rstrip(_EDGES))
                    zero = run.chars[run.starts[i]]
                    rows.append((run.patterns[word].view(np.int64), _item(piece), None, 1, owners[run.row + i],
                                 int(run.chars[begin] - zero), int(run.chars[end] - zero)))
                hit[unknown] = False
                others.update(run.patterns[hit & ~known].view(np.int64).tolist())
                if len(others) > HELD_PATTERNS:
                    rows += [(p, None, None, n, None, None, None) for p, n in others.items()]
                    others.clear()
                yield as_batch(rows)
        yield as_batch([(p, None, None, n, None, None, None) for p, n in others.items()])

    return read


def score_patterns(slots: DataFrame, rounds: int = ROUNDS, good: float = GOOD) -> DataFrame:
    """(pattern, kind): patterns whose slots hold identifiers of one kind nearly always.

    A pattern scores the sum of its different identifiers' scores over one more than all that its
    slots hold. Seeds score 1 for their kind; others score as their best good pattern of the last round.
    """
    held = slots.groupBy("pattern").agg(F.sum(F.when(F.col("item").isNull(), F.col("n"))).alias("others"))
    edges = slots.where(F.col("item").isNotNull()).groupBy("pattern", "item").agg(F.max("kind").alias("kind"))
    sizes = edges.groupBy("pattern").agg(F.count(F.lit(1)).alias("items")).join(held, "pattern")
    all_held = F.col("items") + F.coalesce("others", F.lit(0)) + 1
    # A pattern with too many other words can't become good, whatever its identifiers score.
    sizes = sizes.where(F.col("items") >= good * all_held).select("pattern", all_held.alias("held"))
    edges = stored(edges.join(sizes, "pattern"), "pattern-slots")
    seeds = edges.where(F.col("kind").isNotNull()).withColumn("score", F.lit(1.0))
    unknown = edges.where(F.col("kind").isNull()).drop("kind")

    def patterns(scored: DataFrame) -> DataFrame:
        sums = scored.groupBy("pattern", "kind", "held").agg(F.sum("score").alias("sum"))
        return sums.select("pattern", "kind", (F.col("sum") / F.col("held")).alias("score"))

    found = patterns(seeds)
    for _ in range(rounds - 1):
        # A pattern half of whose slots hold seeds of one kind may vouch for the rest, as far as it is good.
        best = unknown.join(small_side(found.where(F.col("score") > 0.5)), "pattern").groupBy("item").agg(F.max(F.struct("score", "kind")).alias("best"))
        told = unknown.join(small_side(best.select("item", "best.*")), "item").select(*seeds.columns)
        found = stored(patterns(seeds.unionByName(told)), "pattern-scores")
    return found.where(F.col("score") >= good).select("pattern", "kind")


def personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, known, found): spans of known form, and those that only their context gives away.

    Spans are (kind, start, end): the place of the kind in ``KINDS``, and code points with the end
    exclusive. NULL and empty texts have none; repeated rows each get their own; an empty table gives
    no rows; other columns are not read.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("owner"), filled_text().alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    known = stored(texts.mapInArrow(_seeds, f"doc_id {id_type}, owner bigint, known {SPANS}, patterns array<bigint>"), "known-spans")
    bits = pattern_map(known.select(F.explode("patterns").alias("pattern")))
    slots = stored(texts.mapInArrow(_slots(bits), _SLOTS), "slots")
    unknown = slots.where(F.col("owner").isNotNull()).select("pattern", "owner", "start", "end")
    found = unknown.join(small_side(score_patterns(slots)), "pattern").groupBy("owner").agg(
        F.array_sort(F.collect_set(F.struct("kind", "start", "end"))).alias("found"))
    return known.join(small_side(stored(found, "found-spans")), "owner", "left").select(
        "doc_id", "known", F.coalesce("found", F.array().cast(SPANS)).alias("found"))
