"""Byte-level BPE encoding and decoding with each distinct word encoded once.

Texts are cut into pre-tokens. Every block of documents keeps its texts as sequences of
word numbers and sends each of its distinct words once to the task that owns the word, which
encodes it once for the whole corpus. The ids come back to the block, and the word numbers put
them in place. A word that fills the corpus thus costs one entry per block, not one per use.
"""

from __future__ import annotations

import base64
import functools
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from donorscope.llm.common import filled_text
from donorscope.session import ship_package

#: Unicode white space, which the regular expressions of the JVM leave out of \s.
SPACE = r"\x09-\x0D\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: The split pattern of the vocabulary: contractions, words, numbers, other signs and white space.
PRE_TOKEN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^" + SPACE + r"\p{L}\p{N}]+|["
             + SPACE + r"]+(?![^" + SPACE + r"])|[" + SPACE + "]+")
#: Words handled at once when ids are put in place, to bound a task's memory.
SLICE_WORDS = 200_000
#: Rows decoded at once, for the same reason.
DECODE_ROWS = 1000

PARCELS = "block string, part int, words array<string>, ids array<int>, sizes array<int>, doc_ids array<long>, ends array<int>, places binary"


def read_ranks(path: str) -> bytes:
    """The rank file (one ``base64 rank`` per line) as bytes, read where the job is planned."""
    with open(path, "rb") as file:
        return file.read()


@functools.lru_cache(maxsize=2)
def _ranks(lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines.splitlines()) if token}


@functools.lru_cache(maxsize=2)
def _encoding(lines: bytes):
    import tiktoken

    return tiktoken.Encoding("words", pat_str=r"(?s:.+)", mergeable_ranks=_ranks(lines), special_tokens={})


@functools.lru_cache(maxsize=2)
def _token_bytes(lines: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The token-byte table: all tokens' bytes in order of id, and where each begins."""
    ranks = _ranks(lines)
    tokens = [b""] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    starts = np.concatenate([[0], np.cumsum([len(t) for t in tokens])]).astype(np.int64)
    return np.frombuffer(b"".join(tokens), np.uint8), starts


def gather(values: np.ndarray, starts: np.ndarray, picks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the pieces ``values[starts[i]:starts[i + 1]]`` for i in picks; also where each ends."""
    sizes = starts[picks + 1] - starts[picks]
    ends = np.cumsum(sizes)
    total = int(ends[-1]) if len(ends) else 0
    shift = np.repeat(starts[picks] - (ends - sizes), sizes)
    return values[shift + np.arange(total)], ends


def _blocks(parts: int, places: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    schema = pa.schema([("block", pa.string()), ("part", pa.int32()), ("words", pa.list_(pa.string())), ("ids", pa.list_(pa.int32())),
                        ("sizes", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64())), ("ends", pa.list_(pa.int32())), ("places", pa.binary())])

    def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Number a block's distinct words by part; yield the words of each part, or the documents as numbers."""
        for k, batch in enumerate(batches):
            tokens = batch.column("tokens")
            coded = tokens.flatten().dictionary_encode()
            words = coded.dictionary.to_pylist()
            owner = np.fromiter((zlib.crc32(w.encode()) for w in words), np.int64, len(words)) % parts
            order = np.argsort(owner, kind="stable")
            cuts = np.searchsorted(owner[order], np.arange(parts + 1))
            # The key names the block's words: should a rerun cut other blocks, none would meet a wrong dictionary.
            key = f"{TaskContext.get().partitionId()}-{k}-{len(words)}-{zlib.crc32(''.join(words[:1000] + words[-1000:]).encode())}"
            if not places:
                for part in np.unique(owner):
                    own = [words[i] for i in order[cuts[part]:cuts[part + 1]]]
                    yield pa.RecordBatch.from_pylist([{"block": key, "part": int(part), "words": own}], schema=schema)
                continue
            number = np.empty(len(words), np.int32)
            number[order] = np.arange(len(words), dtype=np.int32)
            seen = number[coded.indices.to_numpy(zero_copy_only=False)] if len(words) else np.empty(0, np.int32)
            ends = np.cumsum(pc.fill_null(pc.list_value_length(tokens), 0).to_numpy(zero_copy_only=False))
            yield pa.RecordBatch.from_arrays(
                [pa.array([key]), pa.array([-1], pa.int32()), *(pa.array([None], schema.field(i).type) for i in (2, 3, 4)),
                 pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())), pa.array([ends.astype(np.int32)], pa.list_(pa.int32())),
                 pa.array([pa.compress(seen.tobytes(), "zstd", asbytes=True)], pa.binary())], schema=schema)
            # Workers live on between stages; what this block used goes back to the system first.
            del tokens, coded, words, owner, order, number, seen, ends, batch
            pa.default_memory_pool().release_unused()

    return number_words


def _encode_words(lines: bytes) -> Callable[[pa.Table], pa.Table]:
    def encode(group: pa.Table) -> pa.Table:
        """Encode each distinct word of a part once and answer every block that sent it."""
        lists = group.column("words").combine_chunks()
        coded = lists.flatten().dictionary_encode()
        encoding = _encoding(lines)
        ids = [encoding.encode_ordinary(word) for word in coded.dictionary.to_pylist()]
        starts = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int64)
        flat, ends = gather(np.array([i for x in ids for i in x], np.int32), starts, coded.indices.to_numpy(zero_copy_only=False).astype(np.int64))
        sizes = np.diff(ends, prepend=0).astype(np.int32)
        bounds = np.concatenate([[0], np.cumsum(pc.list_value_length(lists).to_numpy(zero_copy_only=False))]).astype(np.int32)
        outer = np.concatenate([[0], ends])[bounds].astype(np.int32)
        n = group.num_rows
        return pa.table({"block": group.column("block"), "part": group.column("part"), "words": pa.nulls(n, pa.list_(pa.string())),
                         "ids": pa.ListArray.from_arrays(pa.array(outer), pa.array(flat)),
                         "sizes": pa.ListArray.from_arrays(pa.array(bounds), pa.array(sizes)),
                         "doc_ids": pa.nulls(n, pa.list_(pa.int64())), "ends": pa.nulls(n, pa.list_(pa.int32())), "places": pa.nulls(n, pa.binary())})

    return encode


def _place_ids(answers: pa.Table, block: pa.Table) -> pa.Table:
    """Put the ids of a block's words where its documents have them."""
    answers = answers.sort_by("part")
    if not block.num_rows:
        raise RuntimeError("the input changed between two reads; store it before encoding")
    flat = answers.column("ids").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    sizes = answers.column("sizes").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    places = np.frombuffer(pa.decompress(block.column("places")[0].as_py(), _n_words(block) * 4, "zstd", asbytes=True), np.int32)
    if len(places) and places.max() >= len(sizes):
        raise RuntimeError("the input changed between two reads; store it before encoding")
    ends = block.column("ends").combine_chunks().flatten().to_numpy(zero_copy_only=False)
    tokens = np.empty(int(np.bincount(places, minlength=len(sizes)) @ sizes) if len(places) else 0, "<u4")
    stops, first = [np.zeros(1, np.int64)], 0
    while first < len(ends):
        begin = int(ends[first - 1]) if first else 0
        last = max(first + 1, int(np.searchsorted(ends, begin + SLICE_WORDS, "right")))
        ids, reached = gather(flat, starts, places[begin:int(ends[last - 1])].astype(np.int64))
        before = stops[-1][-1]
        stops.append(np.concatenate([[0], reached])[ends[first:last] - begin] + before)
        tokens[before:before + len(ids)] = ids
        first = last
    offsets = (np.concatenate(stops) * 4).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(tokens)])
    return pa.table({"doc_id": block.column("doc_ids").combine_chunks().flatten(), "tokens": packed})


def _n_words(block: pa.Table) -> int:
    """Number of words in a block's documents."""
    ends = block.column("ends")[0].as_py()
    return ends[-1] if ends else 0


def encode_documents(docs: DataFrame, ranks: bytes) -> DataFrame:
    """(doc_id, tokens): each row's token ids packed as little-endian unsigned 32-bit integers.

    The rank table, whose size the vocabulary fixes, is sent to every task. NULL texts are
    encoded as empty, giving no ids; repeated rows and NULL doc_ids give a row each; an empty
    table gives none. ``docs`` is read twice and must return the same rows both times, as a
    stored table does; a difference raises an error.
    """
    spark = docs.sparkSession
    ship_package(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cut = docs.select("doc_id", F.regexp_extract_all(filled_text(), F.lit(PRE_TOKEN), F.lit(0)).alias("tokens"))
    answers = cut.mapInArrow(_blocks(parts, False), PARCELS).groupBy("part").applyInArrow(_encode_words(ranks), PARCELS)
    places = cut.mapInArrow(_blocks(parts, True), PARCELS)
    return answers.groupBy("block").cogroup(places.groupBy("block")).applyInArrow(_place_ids, "doc_id long, tokens binary")


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that its packed ids stand for (NULL for NULL).

    The ids are joined with the token-byte table, one entry per id of the vocabulary.
    """
    ship_package(encoded.sparkSession)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, starts = _token_bytes(ranks)
        for whole in batches:
            for row in range(0, whole.num_rows, DECODE_ROWS):
                batch = whole.slice(row, DECODE_ROWS)
                texts = [None if ids is None else gather(values, starts, np.frombuffer(ids, "<u4").astype(np.int64))[0].tobytes()
                         for ids in batch.column("tokens").to_pylist()]
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], names=[*batch.schema.names, "decoded"])

    return encoded.mapInArrow(decode, StructType([*encoded.schema.fields, StructField("decoded", BinaryType())]))

