"""Remove lines that an earlier document, or an earlier place, already has almost letter for letter.

Equal lines meet by their hash.  Lines within a few edits meet by a segment-partition join:
a line is cut into one segment more than edits are allowed, so at least one segment of the
shorter line occurs unchanged in the longer one, close to its own place.  Substrings of the
right lengths and places probe an index of segments, and a banded bit-parallel edit distance
verifies what they find.

Only the earliest similar line matters.  Lines that share a segment are therefore compared with the few
earliest of them first, and with later ones only where those leave the question open.  A group
of similar lines then costs work in proportion to its size.

Texts are never shuffled for the search: only hashes of segments are, and a fixed-size filter
keeps back probes that no segment can answer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartshare.llm.edit_distance import within_edits
from chartshare.llm.idfilter import id_filter, may_hold
from chartshare.llm.staging import keyed_rows, staged
from chartshare.llm.wordscan import (
    WHITE_SPACE,
    SpanHashes,
    characters,
    constants,
    find_words,
    hash_spans,
    mix,
    row_slices,
    separators,
    span_blocks,
    texts_of,
)

MAX_EDITS = 2
# Shorter lines are compared for equality only: two edits can make them another word.  Bytes say
# more than characters about how much a line says: a Chinese character stands for several letters.
MIN_NEAR_BYTES = 24
# So many of the earliest lines with a segment are compared with all others that have it.
EARLIEST = 16
_KEY_BITS = 27
_LINE_FEED = separators(b"\n")


# For every pair of neighbouring characters, folded to 16 bits, one of 64 bits.
_PAIR_BITS = np.uint64(1) << (mix(np.arange(1 << 16, dtype=np.uint64)) & np.uint64(63))


class _Lines:
    """The lines of a slice of texts that hold more than white space."""

    def __init__(self, column: pa.Array):
        texts = texts_of(column)
        self.data = texts.data
        start, end, first = find_words(texts, _LINE_FEED)
        row = np.repeat(np.arange(len(column)), np.diff(first))
        if len(start):
            # Lines touch at most a line feed, so what follows a line up to the next adds no ink.
            full = np.logical_or.reduceat(~WHITE_SPACE[texts.data], start)
            start, end, row = start[full], end[full], row[full]
        self.start, self.end, self.row = start, end, row
        feeds = np.flatnonzero(texts.data == 10)
        self.number = np.searchsorted(feeds, start) - np.searchsorted(feeds, texts.offsets[row])
        self.length = end - start
        self.hash = hash_spans(texts.data, start, end)
        # The same lines as code points: edits are counted in these.
        self.letters, places = characters(texts.data, np.concatenate([start, end]))
        self.head, self.tail = places[: len(start)], places[len(start) :]
        self.size = self.tail - self.head

    def sketches(self, which: np.ndarray) -> np.ndarray:
        """64 parities of character pairs for each of these lines: an edit changes at most four of them."""
        out = np.zeros(len(which), dtype=np.uint64)
        which, at = which[self.size[which] > 1], np.flatnonzero(self.size[which] > 1)
        pairs = self.size[which] - 1
        begin = np.cumsum(pairs) - pairs
        if len(which):
            spot = np.arange(pairs.sum()) + np.repeat(self.head[which] - begin, pairs)
            pair = self.letters[spot].astype(np.uint16) << np.uint16(8) ^ self.letters[spot + 1].astype(np.uint16)
            out[at] = np.bitwise_xor.reduceat(_PAIR_BITS[pair], begin)
        return out


def _spots(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The two bits that a key sets in a filter."""
    mask = np.uint64((1 << _KEY_BITS) - 1)
    return (keys >> np.uint64(64 - _KEY_BITS)).view(np.int64), (keys & mask).view(np.int64)


def _key_filter(keys: DataFrame, column: str) -> np.ndarray:
    """A filter in which every key sets two bits, so that few others find both set."""
    high = F.shiftrightunsigned(column, 64 - _KEY_BITS)
    low = F.col(column).bitwiseAND(F.lit((1 << _KEY_BITS) - 1))
    return id_filter(keys.select(F.explode(F.array(high, low)).alias("spot")), F.col("spot"), _KEY_BITS)


def _passes(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    high, low = _spots(keys)
    return may_hold(known, high) & may_hold(known, low)


def _segment(length: np.ndarray, i: int, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Begin and end of segment ``i`` of lines of these lengths; the last segments take the remainder."""
    size, longer_from = length // segments, segments - length % segments
    begin = i * size + np.maximum(i - longer_from, 0)
    return begin, begin + size + (i >= longer_from)


def segment_keys(lines: _Lines, use: np.ndarray, edits: int) -> np.ndarray:
    """One key for each segment of the lines ``use``: its content, its number and the line's length."""
    out = np.empty((len(use), edits + 1), dtype=np.uint64)
    salts = constants(edits + 1, 71)
    for some in span_blocks(lines.head[use], lines.tail[use]):
        at = use[some]
        low = int(lines.head[at[0]])
        hashes = SpanHashes.of_characters(lines.letters[low : int(lines.tail[at[-1]])])
        for i in range(edits + 1):
            begin, end = _segment(lines.size[at], i, edits + 1)
            here = lines.head[at] - low
            out[some, i] = mix(hashes.of(here + begin, here + end) + lines.size[at].astype(np.uint64) * salts[i])
    return out


def probe_keys(lines: _Lines, use: np.ndarray, edits: int, shortest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(lines, keys) of all substrings that may equal a segment of a line as long or shorter.

    Left of segment ``i`` there are at most ``i`` edits if it is the first unchanged one, and at
    most ``edits - i`` right of it; that bounds how far it can have moved.  Segments in the same
    place of a line of the same length need no probe, their keys are equal.
    """
    salts = constants(edits + 1, 71)
    for some in span_blocks(lines.head[use], lines.tail[use]):
        block = use[some]
        low = int(lines.head[block[0]])
        hashes = SpanHashes.of_characters(lines.letters[low : int(lines.tail[block[-1]])])
        for less in range(edits + 1):
            # A character has four bytes at most.
            at = block[4 * (lines.size[block] - less) >= shortest]
            other = lines.size[at] - less
            for i in range(edits + 1):
                begin, end = _segment(other, i, edits + 1)
                for shift in range(max(-i, less - (edits - i)), min(i, less + (edits - i)) + 1):
                    if less or shift:
                        fits = (begin + shift >= 0) & (end + shift <= lines.size[at])
                        here = lines.head[at] - low + shift
                        found = hashes.of((here + begin)[fits], (here + end)[fits])
                        yield at[fits], mix(found + other[fits].astype(np.uint64) * salts[i])


def _read_lines(edits: int, shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                lines = _Lines(part.column(1))
                long = lines.length >= shortest
                keys = segment_keys(lines, np.flatnonzero(long), edits)
                offsets = np.concatenate(([0], np.cumsum(long * (edits + 1)))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).take(pa.array(lines.row)),
                        part.column(2).take(pa.array(lines.row)),
                        pa.array(lines.number.astype(np.int32)),
                        pa.array(lines.hash.view(np.int64)),
                        pa.array(lines.sketches(np.arange(len(lines.start))).view(np.int64)),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.ravel().view(np.int64))),
                    ],
                    names=["key", "doc_id", "line", "hash", "sketch", "segments"],
                )

    return run


def _probe(known: np.ndarray, edits: int, shortest: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                lines = _Lines(part.column(1))
                # The earliest place of each line in this slice.
                order = np.lexsort((lines.number, part.column(0).to_numpy()[lines.row]))
                _, at = np.unique(lines.hash[order], return_index=True)
                at = np.sort(order[at])
                at = at[lines.length[at] >= shortest]
                for which, keys in probe_keys(lines, at, edits, shortest):
                    likely = _passes(known, keys)
                    if likely.any():
                        which = which[likely]
                        row = pa.array(lines.row[which])
                        yield pa.RecordBatch.from_arrays(
                            [
                                pa.array(keys[likely].view(np.int64)),
                                pa.array(lines.hash[which].view(np.int64)),
                                pa.array(lines.sketches(which).view(np.int64)),
                                part.column(0).take(row),
                                pa.array(lines.number[which].astype(np.int32)),
                                part.column(2).take(row),
                            ],
                            names=["segment", "hash", "sketch", "key", "line", "doc_id"],
                        )

    return run


def _fetch(wanted: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                lines = _Lines(part.column(1))
                hashes, at = np.unique(lines.hash, return_index=True)
                keep = _passes(wanted, hashes)
                spans = zip(lines.start[at[keep]], lines.end[at[keep]])
                found = [lines.data[a:b].tobytes() for a, b in spans]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[keep].view(np.int64)), pa.array(found, pa.binary())], names=["hash", "content"]
                )

    return run


def _verify(edits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch.append_column("size", batch.column(2).cast(pa.large_binary())), "size"):
                both = pa.concat_arrays([part.column(2), part.column(3)]).cast(pa.large_binary())
                _, offsets, data = both.buffers()
                letters, at = characters(np.frombuffer(data, np.uint8), np.frombuffer(offsets, np.int64)[: len(both) + 1])
                length, n = np.diff(at), part.num_rows
                near = within_edits(letters, at[:n], length[:n], at[n:-1], length[n:], edits)
                yield pa.RecordBatch.from_arrays(part.columns[:2], names=["hash", "near"]).filter(pa.array(near))

    return run


def _place() -> Column:
    """Where a line is; places are in the order of the corpus."""
    return F.struct("key", "line", "doc_id")


def _earlier(lines: DataFrame, others: DataFrame, until: str, edits: int) -> DataFrame:
    """(hash, other, near): lines and others before ``until`` that share a segment and may be within ``edits``."""
    x, y = lines.alias("x"), others.alias("y")
    apart = F.expr("bit_count(x.sketch ^ y.sketch)")
    return (
        x.join(y, (F.col("x.segment") == F.col("y.segment")) & (F.col("y.place") < F.col(f"x.{until}")) & (apart <= 4 * edits))
        .where("x.hash <> y.hash")
        .select("x.hash", F.col("y.hash").alias("other"), F.col("y.place").alias("near"))
        .distinct()
    )


def earliest_near_lines(texts: DataFrame, lines: DataFrame, edits: int, shortest: int) -> DataFrame:
    """For each line that has earlier ones within ``edits`` edits, the place of the first: (hash, near).

    ``lines`` has one row for each different line: hash, sketch, segment keys and its first place.
    """
    index = lines.select(F.explode("segments").alias("segment"), "hash", "sketch", F.col("first").alias("place"))
    fields = "segment long, hash long, sketch long, key long, line int, doc_id long"
    probes = texts.mapInArrow(_probe(_key_filter(index, "segment"), edits, shortest), fields)
    probes = probes.groupBy("segment", "hash").agg(F.first("sketch").alias("sketch"), F.min(_place()).alias("place"))
    order = Window.partitionBy("segment").orderBy("place")
    shared = staged(
        index.unionByName(probes).withColumn("nth", F.row_number().over(order)).withColumn("next", F.lead("hash").over(order))
        .where("nth > 1 or next is not null").drop("next"),
        "shared-segments",
    )
    later = shared.where(F.col("nth") > EARLIEST)
    pairs = staged(_earlier(shared, shared.where(F.col("nth") <= EARLIEST), "place", edits), "line-pairs")
    ends = pairs.select("hash").unionByName(pairs.select(F.col("other").alias("hash"))).unionByName(later.select("hash")).distinct()
    contents = texts.mapInArrow(_fetch(_key_filter(ends, "hash")), "hash long, content binary")
    contents = staged(contents.join(ends, "hash", "left_semi").dropDuplicates(["hash"]), "lines")

    def verified(pairs: DataFrame) -> DataFrame:
        other = contents.select(F.col("hash").alias("other"), F.col("content").alias("other_content"))
        joined = pairs.join(contents, "hash").join(other, "other").select("hash", "near", "content", "other_content")
        near = joined.mapInArrow(_verify(edits), "hash long, near struct<key: long, line: int, doc_id: long>")
        return near.groupBy("hash").agg(F.min("near").alias("near"))

    found = staged(verified(pairs), "near-lines")
    if later.isEmpty():
        return found
    # What is earlier than the best place so far may still be better.
    open_lines = later.join(found, "hash", "left").withColumn("until", F.coalesce("near", "place"))
    more = verified(staged(_earlier(open_lines, later, "until", edits), "line-pairs"))
    return found.unionByName(more).groupBy("hash").agg(F.min("near").alias("near"))


def deduplicate_lines(docs: DataFrame, max_edits: int = MAX_EDITS, min_near_bytes: int = MIN_NEAR_BYTES) -> DataFrame:
    """Take out of every text the lines that occur earlier in the corpus, exactly or within ``max_edits``.

    Documents come in the order of doc_id, lines in that of the text.  Edits are counted in
    characters; lines shorter than ``min_near_bytes`` go only when an equal line is earlier.  Lines of white
    space always stay.  All rows and columns are kept, and three columns are added or replaced:
    ``n_lines`` and ``n_removed`` count lines with content, and ``seen_in`` lists the documents
    that have the removed lines first.  A null text stays null and has no lines.  Each row is a
    document of its own, also where a doc_id repeats; rows without one come last.
    """
    docs = docs.drop("n_lines", "n_removed", "seen_in")
    rows = keyed_rows(docs)
    texts = rows.select("key", "doc.text", F.col("doc.doc_id").cast("long").alias("doc_id"))
    fields = "key long, doc_id long, line int, hash long, sketch long, segments array<long>"
    found = staged(texts.mapInArrow(_read_lines(max_edits, min_near_bytes), fields), "line-places")
    different = staged(
        found.groupBy("hash").agg(
            F.min(_place()).alias("first"), F.max(_place()).alias("last"),
            F.first("sketch").alias("sketch"), F.first("segments").alias("segments"),
        ),
        "different-lines",
    )
    earlier = earliest_near_lines(texts, different.where(F.size("segments") > 0), max_edits, min_near_bytes)
    origin = staged(
        different.join(earlier, "hash", "left")
        .select("hash", F.least("first", "near").alias("origin"), "last")
        .where("origin < last")
        .select("hash", "origin"),
        "repeated-lines",
    )
    repeats = F.col("origin") < _place()
    gone = (
        found.select("key", "doc_id", "line", "hash")
        .join(origin, "hash", "left")
        .groupBy("key")
        .agg(
            F.count("*").cast("int").alias("n_lines"),
            F.collect_set(F.when(repeats, F.col("line"))).alias("gone"),
            F.array_sort(F.collect_set(F.when(repeats, F.col("origin.doc_id")))).alias("seen_in"),
        )
    )
    cut = rows.join(gone, "key", "left").withColumn("lines", F.when(F.size("gone") > 0, F.split("doc.text", "\n")))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "gone")
    text = F.coalesce(F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n"), "doc.text")
    return cut.select(
        *(text.alias(c) if c == "text" else F.col("doc").getField(c).alias(c) for c in docs.columns),
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.greatest(F.size("gone"), F.lit(0)).alias("n_removed"),
        F.coalesce("seen_in", F.array().cast("array<long>")).alias("seen_in"),
    )
