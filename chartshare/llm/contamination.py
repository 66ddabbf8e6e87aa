"""Find benchmark items inside corpus documents.

An item is short and a document may be long, so the similarity of the two whole texts
says little.  Items are therefore grouped by size, and each group is compared with
overlapping stretches of a document that are about as long as its items.  MinHash
values of stretches and items pick candidates; a candidate counts only if the whole
document holds enough of the item's shingles, which is checked exactly.  Items too short for
a shingle are found by their exact sequence of words.

Documents are read once and never shuffled.  The items are the query set: they go to
the tasks in blocks of bounded size, one pass over the documents for each block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartshare.llm.staging import staged
from chartshare.llm.wordscan import PUNCTUATION, constants, find_words, hash_spans, row_slices, shingles, texts_of

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
# An item's MinHash values.  One shared value makes a candidate: with 32, an item that a
# document holds to 80 % is missed about once in a thousand.
HASHES = 32
ITEMS_PER_PASS = 50_000
# The smallest stretch is this many shingles long, the next ones twice as long each.
SMALLEST = 4

_FOUND = "item_id long, containment double"


class _Items:
    """MinHash index of one block of items, grouped by size."""

    def __init__(self, ids: np.ndarray, texts: pa.Array, words: int, hashes: int):
        spelled, first = _text_words(texts)
        all_shingles, begin = shingles(spelled, first, words)
        #: By number of words, for items without a shingle: sorted hashes of all their words and the items.
        self.short: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        counts = np.diff(first)
        for n in np.unique(counts[(counts > 0) & (counts < words)]).tolist():
            members = np.flatnonzero(counts == n)
            runs, at = shingles(spelled, first, n)
            order = np.argsort(runs[at[members]])
            self.short[n] = runs[at[members]][order], members[order]
        self.ids, self.factors = ids, constants(hashes, 29)
        self.sets = [np.unique(all_shingles[a:b]) for a, b in zip(begin[:-1], begin[1:])]
        sizes = np.array([len(s) for s in self.sets], dtype=np.int64)
        level = np.ceil(np.log2(np.maximum(sizes, SMALLEST) / SMALLEST)).astype(int)
        #: By level, and by hash: sorted values and the items they stand for.
        self.levels: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for k in np.unique(level[sizes > 0]):
            members = np.flatnonzero((level == k) & (sizes > 0))
            self.levels[int(k)] = []
            for factor in self.factors:
                values = np.array([(self.sets[i] * factor).min() for i in members], dtype=np.uint64)
                order = np.argsort(values)
                self.levels[int(k)].append((values[order], members[order]))

    def candidates(self, found: np.ndarray, begin: np.ndarray) -> np.ndarray:
        """Distinct (document row, item) pairs that share a MinHash value in some stretch."""
        pairs = [np.empty((0, 2), np.int64)]
        if not self.levels or not len(found):
            return pairs[0]
        lowest, highest = min(self.levels), max(self.levels)
        counts = np.diff(begin)
        for h, factor in enumerate(self.factors):
            size = SMALLEST << lowest
            blocks = -(-counts // size)
            row = np.repeat(np.arange(len(counts)), blocks)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
            least = np.minimum.reduceat(found * factor, begin[row] + nth * size)
            for level in range(lowest, highest + 1):
                if level in self.levels:
                    # A stretch is two neighbouring blocks, so it holds any run of a block's length.
                    both = least.copy()
                    same = row[1:] == row[:-1]
                    both[:-1][same] = np.minimum(least[:-1], least[1:])[same]
                    pairs.append(_matches(both, row, *self.levels[level][h]))
                if level < highest:
                    keep = np.flatnonzero(nth % 2 == 0)
                    least, row, nth = np.minimum.reduceat(least, keep), row[keep], nth[keep] // 2
        return np.unique(np.concatenate(pairs), axis=0)

    def short_matches(self, spelled: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Distinct (document row, item) pairs where all words of a short item follow each other."""
        pairs = [np.empty((0, 2), np.int64)]
        for n, known in self.short.items():
            runs, begin = shingles(spelled, first, n)
            pairs.append(_matches(runs, np.repeat(np.arange(len(first) - 1), np.diff(begin)), *known))
        return np.unique(np.concatenate(pairs), axis=0)


def _matches(values: np.ndarray, row: np.ndarray, known: np.ndarray, items: np.ndarray) -> np.ndarray:
    """(row, item) for every value that items have; several items may share one value."""
    low_bits = np.zeros(1 << 16, dtype=bool)
    low_bits[(known & np.uint64(0xFFFF)).astype(np.int64)] = True
    likely = np.flatnonzero(low_bits[(values & np.uint64(0xFFFF)).astype(np.int64)])
    first = np.searchsorted(known, values[likely])
    n = np.searchsorted(known, values[likely], side="right") - first
    at = np.repeat(first, n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    return np.stack([np.repeat(row[likely], n), items[at]], axis=1)


def _text_words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin."""
    texts = texts_of(column)
    found = find_words(texts, PUNCTUATION)
    return hash_spans(texts.data, found.start, found.end), found.first


def _search(items: _Items, words: int, min_containment: float):
    schema = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("containment", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                spelled, first = _text_words(part.column(1))
                found, begin = shingles(spelled, first, words)
                pairs = items.candidates(found, begin)
                shares = np.zeros(len(pairs))
                last, have = -1, found
                for i, (row, item) in enumerate(pairs):
                    if row != last:
                        last, have = row, np.sort(found[begin[row] : begin[row + 1]])
                    wanted = items.sets[item]
                    spot = np.minimum(np.searchsorted(have, wanted), len(have) - 1)
                    shares[i] = (have[spot] == wanted).mean()
                good = shares >= min_containment
                short = items.short_matches(spelled, first)
                pairs = np.concatenate((pairs[good], short))
                shares = np.concatenate((shares[good], np.ones(len(short))))
                doc_ids = part.column(0).take(pa.array(pairs[:, 0]))
                yield pa.RecordBatch.from_arrays([doc_ids, pa.array(items.ids[pairs[:, 1]]), pa.array(shares)], schema=schema)

    return run


def contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_containment: float = MIN_CONTAINMENT,
    hashes: int = HASHES,
    items_per_pass: int = ITEMS_PER_PASS,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds: (doc_id, item_id, containment).

    ``containment`` is the share of the item's distinct shingles that occur anywhere in the
    document.  Words are compared in lower case and without ASCII punctuation.  Of items with fewer
    words than a shingle, all words must follow each other in the document.  Empty texts and nulls
    match nothing.  An id that repeats in either
    table stands for each of its rows; a pair is returned once, with its largest share.  Other
    columns are ignored.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.lower("text").alias("text")).where(
        "item_id is not null and text is not null"
    )
    passes = max(1, math.ceil(items.count() / items_per_pass))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lower("text").alias("text"))
    result = spark.createDataFrame([], f"doc_id long, {_FOUND}")
    for k in range(passes):
        block = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == k).toArrow().combine_chunks()
        index = _Items(
            block["item_id"].to_numpy(),
            pa.array([], pa.string()) if not len(block) else block["text"].chunk(0),
            shingle_words,
            hashes,
        )
        search = _search(index, shingle_words, min_containment)
        # Written at once, so that only one block's index is held at a time.
        found = staged(texts.mapInArrow(search, f"doc_id long, {_FOUND}"), "benchmark-items")
        result = result.unionByName(found)
    return result.groupBy("doc_id", "item_id").agg(F.max("containment").alias("containment"))
