"""Phrases whose words occur together far more often than apart, per language.

Counting goes from words to longer phrases. The most frequent units of one length (words, then
pairs, then triples) are ranked, and a phrase of the next length is a pair of neighbouring
units, so it has a cell in a square of rank by rank. The square is cut into tiles: full tiles
are counted by direct address (``numpy.bincount``), sparse ones as sorted lists of cells. Units
beyond the ranked ones are counted by hash. A phrase can only be frequent if both of its units
are, which a bitmap of fixed size tells while texts are read; counts stay exact, as the bitmap
only saves work.

Between tasks a phrase is the row of its words' 64-bit numbers, which differ by language. Words
get their letters back at the end, for the phrases that are reported.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from donorscope.llm.common import filled_text, stored
from donorscope.llm.word_hashes import lower_range_hashes, mix, runs, sequence_hashes, text_slices
from donorscope.operators.stats import small_side
from donorscope.session import ship_package

#: Units that get a rank, and the side of a tile of the square of ranks.
RANKED, TILE = 1 << 14, 1 << 10
#: A tile with this many pairs is counted by direct address.
DENSE = 1 << 15
#: Words counted at once in a task.
CHUNK = 1 << 19
#: Rows that a task passes on at once.
ROWS = 1 << 15
#: Bits of the map of frequent units (4 MB).
MAP_BITS = 25
#: The best phrases are first found in so many parts of each language.
PARTS = 64

# Bytes between words: 1 for space and tab, 2 for those that no phrase crosses.
_GAP = np.zeros(256, np.uint8)
_GAP[[0x20, 0x09]] = 1
_GAP[list(b".,;:!?\n\x0b\x0c\r")] = 2


class Words(NamedTuple):
    """All words of some texts: their numbers, the pieces they stand in, and languages as places in ``names``."""

    ids: np.ndarray
    pieces: np.ndarray
    langs: np.ndarray
    names: list[str]


class Units(NamedTuple):
    """Frequent phrases of one length: a bitmap of all, and the words of each ranked one."""

    bits: np.ndarray
    words: np.ndarray


def _read(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, Words]]:
    """(bytes, begins, ends, words) for runs of texts."""
    coded = batch.column("lang").dictionary_encode()
    names = coded.dictionary.to_pylist()
    seeds = np.array([int.from_bytes(blake2b(name.encode(), digest_size=8).digest(), "little") for name in names], np.uint64)
    owner = coded.indices.to_numpy(zero_copy_only=False)
    for row, data, starts in text_slices(batch.column("text")):
        gap = _GAP[data]
        begins, ends = runs(gap == 0, starts)
        text = np.searchsorted(starts, begins, "right") - 1
        langs = owner[row + text]
        ids = mix(lower_range_hashes(data, begins, ends) + seeds[langs])
        # Neither count ever falls, so their sum is the same only within one piece of one text.
        yield data, begins, ends, Words(ids, np.cumsum(gap == 2)[begins] + text, langs, names)


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[Words]:
    """The words of all batches, about ``CHUNK`` at a time; texts are never split."""
    held, size, names = [], 0, {}

    def joined() -> Words:
        last = np.cumsum([0, *(w.pieces[-1] + 1 for w in held[:-1])])
        return Words(np.concatenate([w.ids for w in held]), np.concatenate([w.pieces + k for w, k in zip(held, last)]),
                     np.concatenate([w.langs for w in held]), list(names))

    for batch in batches:
        for *_, words in _read(batch):
            if len(words.ids):
                places = np.array([names.setdefault(name, len(names)) for name in words.names])
                held.append(words._replace(langs=places[words.langs]))
                size += len(words.ids)
            if size >= CHUNK:
                yield joined()
                held, size = [], 0
    if held:
        yield joined()


def _place(units: np.ndarray) -> np.ndarray:
    return (mix(units) >> np.uint64(64 - MAP_BITS)).astype(np.int64)


def _in_map(bits: np.ndarray, units: np.ndarray) -> np.ndarray:
    place = _place(units)
    return (bits[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) == 1


def count_pairs(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct pairs of ranks (i, j) and how often each occurs, tile by tile."""
    tile = (i // TILE) * (RANKED // TILE) + j // TILE
    order = np.argsort(tile, kind="stable")
    tiles, first = np.unique(tile[order], return_index=True)
    cells = ((i % TILE) * TILE + j % TILE)[order]
    found = []
    for t, own in zip(tiles.tolist(), np.split(cells, first[1:])):
        if len(own) >= DENSE:
            counts = np.bincount(own, minlength=TILE * TILE)
            distinct = np.flatnonzero(counts)
            counts = counts[distinct]
        else:
            distinct, counts = np.unique(own, return_counts=True)
        up, across = divmod(t, RANKED // TILE)
        found.append((up * TILE + distinct // TILE, across * TILE + distinct % TILE, counts))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (i, j, i)


def _rows(words: np.ndarray, counts: np.ndarray, langs: pa.Array | None = None) -> Iterator[pa.RecordBatch]:
    """Counted phrases as rows; ``words`` has a row of word numbers per phrase."""
    for start in range(0, len(words), ROWS):
        part = np.ascontiguousarray(words[start:start + ROWS])
        offsets = pa.py_buffer((np.arange(len(part) + 1) * words.shape[1] * 8).astype(np.int32))
        columns = {"key": pa.Array.from_buffers(pa.binary(), len(part), [None, offsets, pa.py_buffer(part)]),
                   "n": pa.array(counts[start:start + ROWS].astype(np.int64))}
        if langs is not None:
            columns["lang"] = langs.slice(start, ROWS)
        yield pa.RecordBatch.from_pydict(columns)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word occurs, and under an empty key how many words each language has."""
    for chunk in _chunks(batches):
        names = pa.array(chunk.names, pa.string())
        ids, first, counts = np.unique(chunk.ids, return_index=True, return_counts=True)
        yield from _rows(ids[:, None], counts, names.take(pa.array(chunk.langs[first])))
        yield from _rows(np.empty((len(names), 0), np.uint64), np.bincount(chunk.langs, minlength=len(names)), names)


def _count_phrases(size: int, known: Units) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Count phrases of ``size`` words, whose two units of one word less are ``known``."""
    ranked = sequence_hashes(list(known.words.T)) if len(known.words) else np.empty(0, np.uint64)
    order = np.argsort(ranked)
    ordered = ranked[order]

    def ranks(units: np.ndarray) -> np.ndarray:
        if not len(ordered):
            return np.full(len(units), -1)
        place = np.minimum(np.searchsorted(ordered, units), len(ordered) - 1)
        return np.where(ordered[place] == units, order[place], -1)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, pieces, *_ in _chunks(batches):
            n = len(ids) - size + 1
            if n < 1:
                continue
            units = sequence_hashes([ids[k:k + n + 1] for k in range(size - 1)])
            often = _in_map(known.bits, units)
            at = np.flatnonzero((pieces[:n] == pieces[size - 1:]) & often[:-1] & often[1:])
            i, j = ranks(units[at]), ranks(units[at + 1])
            both = (i >= 0) & (j >= 0)
            a, b, counts = count_pairs(i[both], j[both])
            if len(a):
                yield from _rows(np.column_stack([known.words[a], known.words[b][:, -1]]), counts)
            rest = at[~both]
            _, first, counts = np.unique(sequence_hashes([units[rest], ids[rest + size - 1]]), return_index=True, return_counts=True)
            rest = rest[first]
            yield from _rows(np.column_stack([ids[rest + k] for k in range(size)]), counts)

    return count


def _bitmap(keys: DataFrame) -> np.ndarray:
    """The map of the phrases in column ``key``: at most 2^19 numbers reach the driver, however many there are."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                words = np.frombuffer(b"".join(batch.column("key").to_pylist()), np.uint64).reshape(batch.num_rows, -1)
                place = _place(sequence_hashes(list(words.T)))
                bit = (np.uint64(1) << (place & 63).astype(np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(place >> 6), pa.array(bit)], names=["slot", "bits"])

    found = keys.select("key").mapInArrow(places, "slot bigint, bits bigint").groupBy("slot").agg(F.bit_or("bits").alias("bits")).toArrow()
    bits = np.zeros(1 << (MAP_BITS - 6), np.uint64)
    bits[found.column("slot").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return bits


def _known(counts: DataFrame, size: int) -> Units:
    """The units of ``size`` words that ``counts`` holds; the most frequent get ranks, in order."""
    top = counts.orderBy(F.col("n").desc(), "key").limit(RANKED).collect()
    words = np.frombuffer(b"".join(row["key"] for row in top), np.uint64).reshape(len(top), size)
    return Units(_bitmap(counts), words)


def phrase_counts(docs: DataFrame, min_count: int, max_words: int) -> tuple[DataFrame, DataFrame]:
    """(phrases, totals): all phrases of 1 to ``max_words`` words that occur ``min_count`` times or more, and words per language.

    Only single words carry their language, as their numbers differ by it.
    """
    counted = docs.mapInArrow(_count_words, "key binary, n bigint, lang string").groupBy("key", "lang").agg(F.sum("n").alias("n"))
    counted = stored(counted.where((F.col("n") >= min_count) | (F.length("key") == 0)), "frequent-words")
    totals = counted.where(F.length("key") == 0).select("lang", F.col("n").alias("total"))
    level = counted.where(F.length("key") > 0)
    phrases = level
    for size in range(2, max_words + 1):
        counted = docs.mapInArrow(_count_phrases(size, _known(level, size - 1)), "key binary, n bigint").groupBy("key").agg(F.sum("n").alias("n"))
        level = stored(counted.where(F.col("n") >= min_count), f"frequent-phrases-{size}")
        phrases = phrases.unionByName(level, allowMissingColumns=True)
    return phrases, totals


def _words_of(start: Column | int, n: Column | int | None = None) -> Column:
    """The part of a phrase's key that stands for ``n`` words from word ``start`` (from 1)."""
    start = F.lit(start) if isinstance(start, int) else start
    n = F.lit(1 << 20) if n is None else F.lit(n) if isinstance(n, int) else n
    return F.substring("key", (start - 1) * 8 + 1, n * 8)


def score_phrases(phrases: DataFrame, covered_percent: int = 80) -> DataFrame:
    """(lang, key, a, l, r, score): candidates by their weakest cut, without those that a longer one covers.

    Cutting a phrase that occurs a times into parts that occur l and r times scores
    floor(2,000,000 a / (l + r)). A phrase goes if it lies in a longer one that occurs
    ``covered_percent`` as often or more. Products are decimals, as they may pass 64 bits.
    """
    size = (F.length("key") / 8).cast("int")
    candidates = phrases.where(size >= 2).select("key", F.col("n").alias("a"))
    parts = small_side(phrases.select(F.col("key").alias("part"), "n", "lang"))
    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.withColumns({"first": _words_of(1, F.col("k")), "rest": _words_of(F.col("k") + 1)})
    cuts = cuts.join(parts.withColumnsRenamed({"part": "first", "n": "l"}), "first")
    cuts = cuts.join(parts.drop("lang").withColumnsRenamed({"part": "rest", "n": "r"}), "rest")
    score = F.expr("cast(2000000 as decimal(18,0)) * cast(a as decimal(20,0)) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    # The cut after the first word tells the language.
    scored = cuts.groupBy("key", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"), F.max("lang").alias("lang"))
    inner = candidates.where(size >= 3).withColumn("from", F.explode(F.sequence(F.lit(1), size - 1))).withColumn(
        "words", F.explode(F.sequence(F.lit(2), F.least(size - F.col("from") + 1, size - 1))))
    covers = inner.select(_words_of(F.col("from"), F.col("words")).alias("key"), "a").groupBy("key").agg(F.max("a").alias("longer"))
    wide = lambda c, factor: F.col(c).cast("decimal(20,0)") * F.lit(factor)
    free = F.col("longer").isNull() | (wide("longer", 100) < wide("a", covered_percent))
    return scored.join(covers, "key", "left").where(free).select("lang", "key", "a", "cut.l", "cut.r", "cut.score")


def _best(scored: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language and those level with the last, found part by part."""
    order = [F.col("score").desc(), F.col("a").desc()]
    part = F.pmod(F.xxhash64("key"), F.lit(PARTS))
    ahead = scored.withColumn("part", part).withColumn("place", F.rank().over(Window.partitionBy("lang", "part").orderBy(*order)))
    return (ahead.where(F.col("place") <= top).withColumn("place", F.rank().over(Window.partitionBy("lang").orderBy(*order)))
            .where(F.col("place") <= top).drop("part", "place"))


def _spell(bits: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The letters of the words in a bitmap, A-Z lower-cased, once per run of texts."""

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            for data, begins, ends, words in _read(batch):
                ids, first = np.unique(words.ids, return_index=True)
                wanted = _in_map(bits, ids)
                new = [(i, k) for i, k in zip(ids[wanted].tolist(), first[wanted].tolist()) if i not in seen]
                if len(seen) < CHUNK:
                    seen.update(i for i, _ in new)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([i.to_bytes(8, "little") for i, _ in new], pa.binary()),
                     pa.array([data[begins[k]:ends[k]].tobytes().lower().decode("utf-8", "replace") for _, k in new], pa.string())], names=["word", "letters"])

    return spell


def collocations(docs: DataFrame, min_count: int = 30, max_words: int = 4, top: int = 2000) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the strongest phrases of each language, best first.

    Texts are split at punctuation and line ends, and no phrase crosses these. a counts the phrase,
    l and r the parts of its weakest cut, n all words of the language. Equal scores are ordered by a,
    then by phrase. NULL and empty texts have no words; a NULL language is ``und``; repeated rows
    count each time; an empty table gives no rows; other columns are not read.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), filled_text().alias("text"))
    phrases, totals = phrase_counts(texts, min_count, max_words)
    best = stored(_best(score_phrases(phrases), top), "best-phrases")
    size = (F.length("key") / 8).cast("int")
    words = best.select("key", F.posexplode(F.transform(F.sequence(F.lit(1), size), lambda i: _words_of(i, 1))).alias("place", "word"))
    letters = texts.mapInArrow(_spell(_bitmap(words.select(F.col("word").alias("key")).distinct())), "word binary, letters string").distinct()
    spelled = words.join(letters, "word").groupBy("key").agg(F.array_sort(F.collect_list(F.struct("place", "letters"))).alias("words"))
    named = best.join(spelled, "key").join(small_side(totals), "lang").withColumn("phrase", F.array_join("words.letters", " "))
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    return named.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
