"""Near-duplicate documents by a multi-index Hamming join over MinHash signatures.

A signature has ``CHUNKS`` chunks of ``WIDTH`` symbols of 16 bits. Two signatures that differ in
fewer than 2 * CHUNKS symbols have, by the pigeonhole principle, a chunk with at most one
differing symbol. Each chunk is therefore indexed once per symbol left out, and every such pair
meets under at least one key. For a similarity of 0.8 a pair differs in 13 of 65 symbols on
average, and in 26 or more about once in ten thousand pairs.

Documents under a key are not paired with each other but with the smallest of them, the hub.
What is still apart after that is compared again hub by hub, where exact distances to the hub
rule out most pairs by the triangle inequality.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorscope.llm.common import free_prefix, stored
from donorscope.llm.components import connected_components
from donorscope.llm.word_hashes import shingle_sets
from donorscope.operators.stats import small_side
from donorscope.session import ship_package

CHUNKS, WIDTH = 13, 5
SYMBOLS = CHUNKS * WIDTH
#: Symbols in which signatures may differ for the index to find a pair for certain.
MAX_DIFFERENT = 2 * CHUNKS - 1
#: Documents in one block of those that ask and those that are asked.
ASKING, ASKED = 1000, 4000
_RANDOM = np.random.default_rng(7)
_FLIP = _RANDOM.integers(0, 2**63, SYMBOLS, dtype=np.uint64)[:, None]
_FACTOR = (_RANDOM.integers(0, 2**63, SYMBOLS, dtype=np.uint64) | np.uint64(1))[:, None]
_KEY_FACTOR = _RANDOM.integers(0, 2**63, (CHUNKS, WIDTH, WIDTH), dtype=np.uint64) | np.uint64(1)
_KEY_FACTOR[:, np.arange(WIDTH), np.arange(WIDTH)] = 0
_KEY_SALT = _RANDOM.integers(0, 2**63, (CHUNKS, WIDTH), dtype=np.uint64)

SIGNED = "doc_id long, n_shingles long, digest binary, sketch array<long>, keys array<long>"


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each of the hash functions over a set."""
    least = np.full(SYMBOLS, np.iinfo(np.uint64).max, np.uint64)
    for k in range(0, len(shingles), 4096):
        np.minimum(least, ((shingles[None, k:k + 4096] ^ _FLIP) * _FACTOR).min(axis=1), out=least)
    return least


def _sign(shingle_size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, least = [], [], []
            for shingles in shingle_sets(batch.column("text"), shingle_size):
                counts.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                least.append(_minima(shingles))
            minima = np.array(least, np.uint64).reshape(-1, SYMBOLS)
            symbols = ((minima >> np.uint64(40)) & np.uint64(0xFFFF)).reshape(-1, CHUNKS, 1, WIDTH) + np.uint64(1)
            keys = (symbols * _KEY_FACTOR).sum(axis=3, dtype=np.uint64) + _KEY_SALT
            keys = (keys ^ (keys >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15)
            sketch = np.ascontiguousarray((minima[:, :64] >> np.uint64(40)).astype(np.uint8)).view(np.int64)
            flat = keys.reshape(-1).view(np.int64)
            bounds = np.arange(len(counts) + 1, dtype=np.int32) * (CHUNKS * WIDTH)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(counts) + 1, dtype=np.int32) * 8), pa.array(sketch.ravel())),
                 pa.ListArray.from_arrays(pa.array(bounds), pa.array(flat))], names=["doc_id", "n_shingles", "digest", "sketch", "keys"])

    return sign


def _compare(shingle_size: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Exact similarity of the two full sets of each pair."""
        for batch in batches:
            shared, union = [], []
            for one, other in zip(shingle_sets(batch.column("text_a"), shingle_size), shingle_sets(batch.column("text_b"), shingle_size)):
                both = len(np.intersect1d(one, other, assume_unique=True))
                shared.append(both)
                union.append(len(one) + len(other) - both)
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(shared, pa.int64()), pa.array(union, pa.int64())],
                                             names=["a", "b", "shared", "joint"])

    return compare


def _different(one: Column, other: Column) -> Column:
    """In how many of 64 one-byte symbols two sketches of eight longs differ."""
    total = F.lit(0)
    for i in range(8):
        x = one[i].bitwiseXOR(other[i])
        for shift in (4, 2, 1):
            x = x.bitwiseOR(F.shiftrightunsigned(x, shift))
        total = total + F.bit_count(x.bitwiseAND(F.lit(0x0101010101010101)))
    return total


def _alike(sketch_a: Column, sketch_b: Column, n_a: Column, n_b: Column, percent: int) -> Column:
    """What a pair must meet to be worth an exact comparison."""
    return (100 * F.least(n_a, n_b) >= percent * F.greatest(n_a, n_b)) & (_different(sketch_a, sketch_b) <= MAX_DIFFERENT)


def _compared(pairs: DataFrame, texts: DataFrame, shingle_size: int, name: str) -> DataFrame:
    """(a, b, shared, joint): sizes of the intersection and the union of the pairs' sets."""
    one, other = (texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab")
    return stored(pairs.join(one, "a").join(other, "b").select("a", "b", "text_a", "text_b")
                  .mapInArrow(_compare(shingle_size), "a long, b long, shared long, joint long"), name)


def _find_links(shingle_size: int, percent: int):
    def find_links(group: pa.Table) -> pa.Table:
        """Links between documents of the same unit but different components: as many as it takes to join these, no more."""
        group = group.combine_chunks().sort_by([("hub", "ascending"), ("ask_part", "ascending"), ("part", "ascending"), ("asks", "descending")])
        unit = np.stack([group.column(c).to_numpy() for c in ("hub", "ask_part", "part")], axis=1)
        cuts = np.concatenate([[0], np.flatnonzero((unit[1:] != unit[:-1]).any(axis=1)) + 1, [len(unit)]])
        ids, far = (group.column(c).to_numpy() for c in ("doc_id", "far"))
        names, component = np.unique(group.column("component").to_numpy(), return_inverse=True)
        # Components that links have joined so far share a label, and are not compared again.
        label = np.arange(len(names))
        asks = group.column("asks").to_numpy(zero_copy_only=False)
        sketch = group.column("sketch").combine_chunks().flatten().to_numpy(zero_copy_only=False).view(np.uint8).reshape(-1, 64)
        sets = list(shingle_sets(group.column("text").combine_chunks(), shingle_size))
        size = np.array([len(x) for x in sets])
        found = []
        for first, last in zip(cuts[:-1], cuts[1:]):
            members = np.arange(first, last)[~asks[first:last]]
            for one in range(first, last - len(members)):
                able = members[(label[component[members]] != label[component[one]]) & (100 * np.minimum(size[members], size[one]) >= percent * np.maximum(size[members], size[one]))
                               & ~(np.abs(far[members] - far[one]) > 1 - percent / 100 + 1e-9)]
                able = able[(sketch[able] != sketch[one]).sum(axis=1) <= MAX_DIFFERENT]
                if len(able):
                    places = np.concatenate([[0], np.cumsum(size[able])[:-1]])
                    shared = np.add.reduceat(np.isin(np.concatenate([sets[i] for i in able]), sets[one]).astype(np.int64), places)
                    linked = able[100 * shared >= percent * (size[able] + size[one] - shared)]
                    for i in linked[np.unique(label[component[linked]], return_index=True)[1]]:
                        label[label == label[component[i]]] = label[component[one]]
                        found.append((ids[one], ids[i]))
        pairs = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})

    return find_links


def _links_beyond_hubs(apart: DataFrame, texts: DataFrame, shingle_size: int, percent: int) -> DataFrame:
    """(a, b): links between documents that share a hub and are in different components.

    Of such a pair at least one is outside the hub's component. Those documents ask all others
    of the hub, in blocks of bounded size on both sides; only links leave a task.
    """
    outside = F.col("component") != F.col("hub_component")
    parts = (apart.groupBy("hub").agg(F.count_if(outside).alias("asking"), F.count(F.lit(1)).alias("n")).where("asking > 0 and n > 1")
             .select("hub", F.ceil(F.col("asking") / ASKING).alias("ask_parts"), F.ceil(F.col("n") / ASKED).alias("parts")))
    own = lambda parts: F.pmod(F.xxhash64("doc_id"), parts)
    every = lambda parts: F.explode(F.sequence(F.lit(0).cast("long"), F.col(parts) - 1))
    placed = apart.join(parts, "hub")
    facts = ["hub", "doc_id", "sketch", "far", "component"]
    asking = placed.where(outside).select(*facts, F.lit(True).alias("asks"), own("ask_parts").alias("ask_part"), every("parts").alias("part"))
    asked = placed.select(*facts, F.lit(False).alias("asks"), every("ask_parts").alias("ask_part"), own("parts").alias("part"))
    rows = stored(asking.unionByName(asked), "asking")
    buckets = rows.count() // ASKED + 1
    return stored(rows.join(texts, "doc_id").withColumn("bucket", F.pmod(F.xxhash64("hub", "ask_part", "part"), F.lit(buckets)))
                  .groupBy("bucket").applyInArrow(_find_links(shingle_size, percent), "a long, b long"), "links-beyond")


def duplicate_groups(docs: DataFrame, shingle_size: int = 2, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every document with a doc_id.

    Words are split at ASCII white space with A-Z lower-cased. Documents are linked when
    their sets of shingles overlap by ``percent`` or more, which is confirmed on the full
    sets; a component is named after its smallest doc_id, the one that is kept. Texts that
    are NULL, empty or without words have no shingles and are linked with nothing. Rows that
    share a doc_id should be made one before; an empty table gives none.
    """
    ship_package(docs.sparkSession)
    docs = docs.where(F.col("doc_id").isNotNull()).select("doc_id", "text")
    signed = stored(docs.mapInArrow(_sign(shingle_size), SIGNED), "signatures")
    # Equal sets are one class, which its smallest document stands for from here on.
    classes = signed.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    classes = stored(signed.select("doc_id", "n_shingles", "digest").join(classes, "digest", "left").select("doc_id", "n_shingles", "class_id"), "classes")
    heads = signed.join(classes.where("class_id = doc_id").select("doc_id"), "doc_id", "left_semi")
    keyed = heads.select("doc_id", F.explode("keys").alias("key"))
    hubs = keyed.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last").select("key", "hub")
    spokes = keyed.join(hubs, "key").select("hub", "doc_id").distinct()
    facts = heads.select("doc_id", "sketch", "n_shingles")
    hub_facts = facts.select(F.col("doc_id").alias("hub"), F.col("sketch").alias("hub_sketch"), F.col("n_shingles").alias("hub_n"))
    near = _alike(F.col("sketch"), F.col("hub_sketch"), F.col("n_shingles"), F.col("hub_n"), percent) & (F.col("hub") < F.col("doc_id"))
    spokes = stored(spokes.join(facts, "doc_id").join(hub_facts, "hub").select("hub", "doc_id", "sketch", "n_shingles", near.alias("near")), "spokes")

    texts = stored(docs.join(small_side(spokes.select("doc_id").distinct()), "doc_id", "left_semi"), "texts")
    to_hub = _compared(spokes.where("near").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")), texts, shingle_size, "hub-pairs")
    linked = F.col("shared") * 100 >= F.col("joint") * percent
    groups = connected_components(to_hub.where(linked))

    # Documents that share a hub but no group: the distance to the hub bounds the distance to each other.
    named = groups.select(F.col("node").alias("doc_id"), "component")
    apart = (spokes.where("hub < doc_id")
             .join(to_hub.select(F.col("a").alias("hub"), F.col("b").alias("doc_id"), (1 - F.col("shared") / F.col("joint")).alias("far")), ["hub", "doc_id"], "left")
             .join(named, "doc_id", "left").join(named.toDF("hub", "hub_component"), "hub", "left")
             .select("hub", "doc_id", "sketch", "far", F.coalesce("component", "doc_id").alias("component"), F.coalesce("hub_component", "hub").alias("hub_component")))
    rest = _links_beyond_hubs(stored(apart, "apart"), texts, shingle_size, percent)
    links = groups.select(F.col("node").alias("a"), F.col("component").alias("b")).unionByName(rest)
    groups = connected_components(links)
    component = F.coalesce("component", "class_id", "doc_id")
    return classes.join(groups.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle_size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with its own columns.

    The one with the smallest doc_id stays, rows without one coming last. Rows that share a
    doc_id, or have none, are documents of their own, so of a row delivered twice one stays.
    Rows without words are no duplicates of each other unless they repeat a doc_id.
    """
    p = free_prefix(docs)
    # Row numbers can differ when a table is computed again, so they are stored with it.
    numbered = stored(docs.withColumn(p + "row", F.monotonically_increasing_id()), "numbered-rows")
    rows = numbered.select(F.col(p + "row").alias("row"), F.col("doc_id").alias("id"))
    groups = duplicate_groups(numbered.select(F.col(p + "row").alias("doc_id"), "text"), shingle_size, percent)
    wordless = F.when((F.col("n_shingles") == 0) & F.col("id").isNotNull(), F.col("id"))
    kept = (groups.withColumnRenamed("doc_id", "row").join(rows, "row")
            .groupBy(wordless.alias("wordless"), F.when(wordless.isNull(), F.col("component_id")).alias("component"))
            .agg(F.min(F.struct(F.isnull("id").alias("unnamed"), "id", "row")).alias("first")).select(F.col("first.row").alias(p + "row")))
    return numbered.join(kept, p + "row", "left_semi").drop(p + "row")
