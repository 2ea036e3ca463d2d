"""Fill-in-the-middle transformation: a text is cut in three and its middle moved to the end.

Cuts are given in code points but texts are UTF-8, so each cut needs the byte where a code point
ends. Eight bytes are looked at as one number: arithmetic marks the bytes that end a code point,
a population count gives their number per word, a search in the running total finds the word of
a cut, and the byte within it follows from running counts that one multiplication gives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from donorscope.llm.common import filled_text
from donorscope.llm.word_hashes import text_slices
from donorscope.session import ship_package

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_ONES = np.uint64(0x0101010101010101)


class UnitEnds:
    """Where code points end in UTF-8 bytes."""

    def __init__(self, data: np.ndarray):
        words = np.zeros(len(data) // 8 + 2, "<u8")
        words.view(np.uint8)[:len(data)] = data
        # A byte continues a code point if its top bits are 10; the byte before any other ends one.
        begins = ~((words >> np.uint64(7)) & ~(words >> np.uint64(6))) & _ONES
        self.ends = (begins[:-1] >> np.uint64(8)) | (begins[1:] << np.uint64(56))
        self.total = np.concatenate([[0], np.cumsum(np.bitwise_count(self.ends), dtype=np.int64)])

    def before(self, offsets: np.ndarray) -> np.ndarray:
        """Number of code points that end before each byte offset."""
        word, byte = offsets >> 3, (offsets & 7).astype(np.uint64)
        below = (np.uint64(1) << (byte * np.uint64(8))) - np.uint64(1)
        return self.total[word] + np.bitwise_count(self.ends[word] & below)

    def after(self, counts: np.ndarray) -> np.ndarray:
        """Byte offset right after each so manieth code point (counted from 1)."""
        word = np.searchsorted(self.total, counts, "left") - 1
        within = (counts - self.total[word]).astype(np.uint8)
        running = (self.ends[word] * _ONES).view(np.uint8).reshape(-1, 8)
        return word * 8 + (running < within[:, None]).sum(axis=1) + 1


def cut_offsets(data: np.ndarray, starts: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(code points, cuts in code points, cuts in bytes) of texts that follow each other in ``data``.

    Each row of ``draws`` has two numbers; modulo the number of places in the text they give its cuts.
    """
    ends = UnitEnds(data)
    before = ends.before(starts)
    n = np.diff(before)
    cuts = np.sort(draws % (n + 1)[:, None], axis=1)
    offsets = np.repeat(starts[:-1, None], 2, axis=1)
    inner = cuts > 0
    offsets[inner] = ends.after((before[:-1, None] + cuts)[inner])
    return n, cuts, offsets


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    p, s, m = PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()
    for batch in batches:
        draws = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("h1", "h2")], axis=1)
        forms = batch.column("form").to_pylist()
        for row, data, starts in text_slices(batch.column("text")):
            rows = len(starts) - 1
            n, cuts, offsets = cut_offsets(data, starts, draws[row:row + rows])
            whole, outputs = data.tobytes(), []
            for form, begin, end, (a, b) in zip(forms[row:], starts[:-1].tolist(), starts[1:].tolist(), offsets.tolist()):
                if form == "plain":
                    outputs.append(whole[begin:end])
                elif form == "psm":
                    outputs.append(b"".join((p, whole[begin:a], s, whole[b:end], m, whole[a:b])))
                else:
                    outputs.append(b"".join((s, whole[b:end], p, whole[begin:a], m, whole[a:b])))
            plain = np.array([form == "plain" for form in forms[row:row + rows]], bool)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").slice(row, rows), pa.array(n), batch.column("form").slice(row, rows), pa.array(cuts[:, 0], mask=plain),
                 pa.array(cuts[:, 1] - cuts[:, 0], mask=plain), pa.array(outputs, pa.binary()).cast(pa.string())],
                names=["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = 1, plain_percent: int = 10, suffix_first_percent: int = 20) -> DataFrame:
    """(doc_id, n, form, prefix_chars, middle_chars, output): every text rearranged for infilling.

    Forms: ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) and ``plain`` (unchanged,
    without cuts). Form and cuts follow from a hash of seed and doc_id, so reruns agree. NULL texts
    count as empty; empty texts and those that contain a marker stay plain; a NULL doc_id is hashed
    as an empty one; repeated rows give equal rows; an empty table gives none.
    """
    ship_package(docs.sparkSession)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring("_digest", 8 * i - 7, 8), 16, 10).cast("long")
    text = filled_text()
    marked = (text == "") | text.contains(PREFIX) | text.contains(SUFFIX) | text.contains(MIDDLE)
    form = (F.when(marked | (draw(3) % 100 >= 100 - plain_percent), "plain").when(draw(4) % 100 < suffix_first_percent, "spm").otherwise("psm"))
    drawn = docs.select("doc_id", text.alias("text"), digest.alias("_digest")).select(
        "doc_id", "text", draw(1).alias("h1"), draw(2).alias("h2"), form.alias("form"))
    return drawn.mapInArrow(_rearrange, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output string")


def restore_text(output: Column, form: Column) -> Column:
    """The original text of a rearranged one."""
    part = lambda i: F.element_at(F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1), i)
    return (F.when(form == "plain", output).when(form == "psm", F.concat(part(2), part(4), part(3)))
            .otherwise(F.concat(part(3), part(4), part(2))))
