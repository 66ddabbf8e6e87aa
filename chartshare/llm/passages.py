"""Remove passages that an earlier document already has, word for word.

The corpus is seen as a de Bruijn graph whose edges are runs of ``window`` words.  An edge
that occurs in several documents belongs to a repeated passage, and inside a passage each
edge has one successor.  Such unbranched paths are compacted: neighbouring edges with the
same anchor (the smallest hash of five words inside them) travel as one row, and one join
settles them when the whole path has an earlier source.  Only paths that branch, at the
borders of passages, are taken apart into single edges.

Three steps keep the shuffles small.  Anchors that a single document has are dropped
first, as they cannot lie in a repeated passage.  Each slice of texts settles repeats
within itself, so a passage that a third of the corpus shares sends one row for each slice
rather than one for each document.  Every path and edge carries its place (document and
word number), and the texts are joined with the settled spans at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartshare.llm.idfilter import id_filter, may_hold
from chartshare.llm.staging import staged
from chartshare.llm.wordscan import SpanHashes, find_words, hash_spans, mix, row_slices, shingles, texts_of

WINDOW_WORDS = 13
ANCHOR_WORDS = 5
# Paths are cut after so many edges, which bounds a row's size where one word repeats for long.
MAX_PATH = 64
_KEY_BITS = 27


class _Paths:
    """The edges of a slice of texts, in runs that share an anchor."""

    def __init__(self, column: pa.Array, window: int):
        texts = texts_of(column)
        words = find_words(texts)
        hashes = hash_spans(texts.data, words.start, words.end)
        self.edges, begin = shingles(hashes, words.first, window)
        row = np.repeat(np.arange(len(column)), np.diff(begin))
        number = np.arange(len(row)) - begin[row]
        self.row, self.first_word = row, number
        if not len(row):
            self.start = self.size = np.empty(0, np.int64)
            self.anchor = np.empty(0, np.uint64)
            return
        short = min(ANCHOR_WORDS, window)
        everywhere, _ = shingles(hashes, np.array([0, len(hashes)]), short, seed=5)
        # The smallest of the window's short runs, by doubling.
        least, covered, wanted = everywhere, 1, window - short + 1
        while covered < wanted:
            step = min(covered, wanted - covered)
            least, covered = np.minimum(least[:-step], least[step:]), covered + step
        anchor = least[words.first[row] + number]
        head = np.ones(len(row), dtype=bool)
        head[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])
        since = np.arange(len(row)) - np.maximum.accumulate(np.where(head, np.arange(len(row)), 0))
        self.start = np.flatnonzero(since % MAX_PATH == 0)
        self.size = np.diff(np.append(self.start, len(row)))
        self.anchor = anchor[self.start]


def _smallest_first(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Whether each entry's key also occurs with a smaller id."""
    order = np.lexsort((ids, keys))
    k, i = keys[order], ids[order]
    head = np.ones(len(k), dtype=bool)
    head[1:] = k[1:] != k[:-1]
    smallest = i[np.maximum.accumulate(np.where(head, np.arange(len(k)), 0))]
    out = np.empty(len(k), dtype=bool)
    out[order] = i > smallest
    return out


def _anchors(window: int):
    """Each anchor of a slice, and whether one (1) or more (2) of its documents have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                paths = _Paths(part.column(1), window)
                row = paths.row[paths.start]
                order = np.lexsort((row, paths.anchor))
                anchor, row = paths.anchor[order], row[order]
                head = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1])) if len(anchor) else order
                last = np.append(head[1:], len(anchor)) - 1 if len(anchor) else order
                several = (row[last] != row[head]).astype(np.int32) + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[head].view(np.int64)), pa.array(several.astype(np.int32))], names=["anchor", "n"]
                )

    return run


def _shared_paths(shared: np.ndarray, window: int):
    """Paths whose anchor several documents may have.  Those that the slice settles carry no edges."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                paths = _Paths(part.column(1), window)
                use = may_hold(shared, (paths.anchor >> np.uint64(64 - _KEY_BITS)).view(np.int64))
                start, size = paths.start[use], paths.size[use]
                key = SpanHashes(paths.edges).of(start, start + size)
                ids = part.column(0).to_numpy()[paths.row[start]]
                settled = _smallest_first(key, ids)
                # A settled path meets nothing further on: its key is its own place.
                place = mix(ids.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) + paths.first_word[start].astype(np.uint64))
                key = np.where(settled, place, key)
                sent = np.where(settled, 0, size)
                offsets = np.concatenate(([0], np.cumsum(sent)))
                edges = paths.edges[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], sent)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(key.view(np.int64)),
                        pa.array(ids),
                        pa.array(paths.first_word[start].astype(np.int32)),
                        pa.array(size.astype(np.int32)),
                        pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(edges.view(np.int64))),
                    ],
                    names=["path", "doc_id", "start", "size", "edges"],
                )

    return run


def _cut(window: int):
    """Count words and removed words, and join what stays with single spaces."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                texts = texts_of(part.column(1))
                words = find_words(texts)
                change = np.zeros(len(words.start) + 1, dtype=np.int64)
                for column, sign, extra in ((part.column(2), 1, 0), (part.column(3), -1, window - 1)):
                    offsets = column.offsets.to_numpy()
                    row = np.repeat(np.arange(part.num_rows), np.diff(offsets))
                    values = column.values.to_numpy()[offsets[0] : offsets[-1]]
                    np.add.at(change, words.first[row] + values + extra, sign)
                keep = np.cumsum(change)[:-1] == 0
                # Each kept word takes the byte before it along, which becomes the space between words.
                row = np.repeat(np.arange(part.num_rows), np.diff(words.first))[keep]
                start, end = words.start[keep], words.end[keep]
                before = start > texts.offsets[row]
                mark = np.zeros(len(texts.data) + 1, dtype=np.int8)
                mark[start - before] += 1
                mark[end] -= 1
                letters = texts.data.copy()
                letters[(start - 1)[before]] = 32
                taken = np.cumsum(mark[:-1], dtype=np.int8).astype(bool)
                kept = letters[taken].tobytes()
                ends = np.concatenate(([0], np.cumsum(taken)))[texts.offsets]
                first = np.searchsorted(row, np.arange(part.num_rows))
                leading = np.zeros(part.num_rows, dtype=np.int64)
                some = ends[1:] > ends[:-1]
                leading[some] = before[first[some]]
                n_words = np.diff(words.first)
                n_kept = np.bincount(row, minlength=part.num_rows)
                texts_kept = [kept[a:b] for a, b in zip(ends[:-1] + leading, ends[1:])]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.array(n_words.astype(np.int64)),
                        pa.array((n_words - n_kept).astype(np.int64)),
                        pa.array([hashlib.sha256(x).hexdigest() for x in texts_kept], pa.string()),
                        pa.array(texts_kept, pa.binary()),
                    ],
                    names=["doc_id", "n_words", "n_removed", "kept_sha256", "kept"],
                )

    return run


def repeated_spans(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Runs of windows that also start in a document with a smaller id: (doc_id, first, last).

    ``first`` and ``last`` number the words, from 0, at which the run's first and last window start.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    anchors = texts.mapInArrow(_anchors(window), "anchor long, n int").groupBy("anchor").agg(F.sum("n").alias("n"))
    shared = id_filter(anchors.where("n > 1"), F.shiftrightunsigned("anchor", 64 - _KEY_BITS), _KEY_BITS)
    paths = texts.mapInArrow(
        _shared_paths(shared, window), "path long, doc_id long, start int, size int, edges array<long>"
    )
    # Rows come in the order of doc_id, so the running minimum is the source and nothing is buffered.
    source = F.min("doc_id").over(Window.partitionBy("path").orderBy("doc_id"))
    whole = (F.size("edges") == 0) | (source < F.col("doc_id"))
    paths = staged(
        paths.withColumn("whole", whole).withColumn("edges", F.when(~F.col("whole"), F.col("edges"))), "paths"
    )
    edges = paths.where("not whole").select("doc_id", "start", F.posexplode("edges").alias("nth", "edge"))
    source = F.min("doc_id").over(Window.partitionBy("edge").orderBy("doc_id"))
    single = edges.withColumn("source", source).where("source < doc_id").withColumn("at", F.expr("start + nth"))
    return (
        paths.where("whole")
        .select("doc_id", F.col("start").alias("first"), F.expr("start + size - 1").alias("last"))
        .unionByName(single.select("doc_id", F.col("at").alias("first"), F.col("at").alias("last")))
    )


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Take every word out that lies in a run of ``window`` words which a smaller doc_id also has.

    Words are what stands between ASCII white space.  Returns (doc_id, n_words, n_removed,
    kept_sha256, kept): ``kept`` are the remaining words joined with single spaces, as UTF-8 bytes.
    All runs are judged on the input, not on what other removals leave.  Repeats inside one document
    stay.  Null and empty texts have no words; rows that repeat a doc_id count as one document, each
    returns a row.  Other columns are ignored.
    """
    spans = (
        repeated_spans(docs, window)
        .groupBy(F.col("doc_id").alias("_doc"))
        .agg(F.collect_list("first").alias("first"), F.collect_list(F.expr("last + 1")).alias("end"))
    )
    none = F.array().cast("array<int>")
    joined = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        spans, F.col("doc_id") == F.col("_doc"), "left"
    )
    return joined.select("doc_id", "text", F.coalesce("first", none), F.coalesce("end", none)).mapInArrow(
        _cut(window), "doc_id long, n_words long, n_removed long, kept_sha256 string, kept binary"
    )
