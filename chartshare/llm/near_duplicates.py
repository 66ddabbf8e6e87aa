"""Near-duplicate documents by DartMinHash signatures, banding and exact verification.

A document is a weighted set: its five-word shingles, weighted by how often they occur.
Plain weighted MinHash evaluates every hash function on every element.  DartMinHash
(Christiani, 2020) turns this round: each unit of weight receives a few hashed darts,
a dart names one coordinate of the signature, and the earliest dart of a coordinate is
its value.  Two documents agree in a coordinate with a probability equal to their
weighted Jaccard similarity, and the work is about one dart per word.

Bands of coordinates make buckets.  A bucket never expands into all its pairs: members
are compared with the most typical of them.  Buckets whose members are still apart afterwards make
families, which are compared in blocks of bounded size that return links only.  Every accepted
link is verified on the full shingle sets.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartshare.llm.components import with_component
from chartshare.llm.idfilter import id_filter, may_hold, spot_of
from chartshare.llm.staging import staged
from chartshare.llm.wordscan import constants, find_words, hash_spans, mix, row_slices, shingles, texts_of

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# 40 bands of 6: a pair at similarity 0.8 shares a band with probability 0.99999.
BANDS, BAND_ROWS = 40, 6
# Documents, and shingles, on each side of one comparison within a family.
BLOCK, BLOCK_SHINGLES = 2048, 2_000_000
# A sketch has four bits of each coordinate.  Sketches this many standard deviations further apart
# than those of just similar texts are not compared in full.
SKETCH_DEVIATIONS = 3

# How many darts land in one unit of weight and one unit of time: limits of the Poisson
# distribution with mean 1, as fractions of 2**64.
_POISSON = np.array(
    [min(int(sum(math.exp(-1) / math.factorial(i) for i in range(n + 1)) * 2**64), 2**64 - 1) for n in range(16)],
    dtype=np.uint64,
)


def weighted_shingles(column: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text in order of their hash, their weights, and where each text begins."""
    texts = texts_of(column)
    found = find_words(texts)
    values, begin = shingles(hash_spans(texts.data, found.start, found.end), found.first, words)
    row = np.repeat(np.arange(len(column)), np.diff(begin))
    values = values[np.lexsort((values, row))]
    new = np.ones(len(values), dtype=bool)
    new[1:] = (values[1:] != values[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(new)
    weights = np.diff(np.append(at, len(values)))
    return values[at], weights, np.searchsorted(row[at], np.arange(len(column) + 1))


def dart_signatures(elements: np.ndarray, weights: np.ndarray, begin: np.ndarray, size: int) -> np.ndarray:
    """One row of ``size`` values for each weighted set; sets without elements get infinities.

    A value is the time at which the coordinate's first dart landed.  Equal values mean the
    same dart, as times have 53 random bits.
    """
    n = len(begin) - 1
    signature = np.full(n * size, np.inf)
    row = np.repeat(np.repeat(np.arange(n), np.diff(begin)), weights)
    # One cell for each unit of weight; the cells of an element are numbered from 0.
    nth = np.arange(len(row)) - np.repeat(np.cumsum(weights) - weights, weights)
    cells = mix(np.repeat(elements, weights) + nth.astype(np.uint64) * np.uint64(0xA0761D6478BD642F))
    total = np.bincount(row, minlength=n)
    pending = total > 0
    until = np.zeros(n)
    enough = size * (math.log(size) + 4)
    while pending.any():
        since = until.copy()
        until[pending] = np.maximum(until[pending] * 2, enough / total[pending])
        _throw(signature, size, cells, row, since, np.where(pending, until, 0))
        pending &= np.isinf(signature.reshape(n, size)).any(axis=1)
    return signature.reshape(n, size)


def _throw(signature, size, cells, row, since, until) -> None:
    """Land all darts with a time from ``since`` up to ``until`` of their row."""
    use = np.flatnonzero(until[row] > 0)
    cells, row = cells[use], row[use]
    unit = 0
    while len(cells):
        seeds = mix(cells + np.uint64((unit + 1) * 0xE7037ED1A0B428DB % 2**64))
        darts = np.searchsorted(_POISSON, seeds, side="right")
        active = np.flatnonzero((darts > 0) & (since[row] < unit + 1))
        nth = 0
        while len(active):
            thrown = mix(seeds[active] + np.uint64((nth + 1) * 0x8EBC6AF09C88C6E3 % 2**64))
            time = unit + (thrown >> np.uint64(11)) * 2.0**-53
            where = row[active]
            lands = (time < until[where]) & (time >= since[where])
            coordinate = (mix(thrown[lands]) % np.uint64(size)).astype(np.int64)
            np.minimum.at(signature, where[lands] * size + coordinate, time[lands])
            nth += 1
            active = active[darts[active] > nth]
        unit += 1
        more = until[row] > unit
        cells, row = cells[more], row[more]


def _sketches(signature: np.ndarray) -> np.ndarray:
    """Four bits of each coordinate, in 64-bit words."""
    codes = (mix(signature) >> np.uint64(17)).astype(np.uint8) & np.uint8(15)
    codes = np.pad(codes, ((0, 0), (0, -codes.shape[1] % 16)))
    return np.ascontiguousarray(codes[:, ::2] | codes[:, 1::2] << np.uint8(4)).view(np.int64)


def _sketch_limit(size: int, similarity: float) -> int:
    """How many bits may differ: a coordinate that differs changes two of its four bits on average."""
    apart = 1 - similarity
    return int(2 * size * apart + SKETCH_DEVIATIONS * math.sqrt(size * (5 * apart - 4 * apart**2)))


def _sign(words: int, bands: int, band_rows: int):
    factors = constants(band_rows, 41)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                elements, weights, begin = weighted_shingles(part.column(2), words)
                signature = dart_signatures(elements, weights, begin, bands * band_rows).view(np.uint64)
                keys = mix((signature.reshape(-1, bands, band_rows) * factors).sum(axis=2, dtype=np.uint64))
                keys = mix(keys + np.arange(bands, dtype=np.uint64)).view(np.int64)
                sketch = _sketches(signature)
                width = sketch.shape[1]
                has = np.diff(begin) > 0
                offsets = np.concatenate(([0], np.cumsum(has * bands))).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        part.column(1),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys[has].ravel())),
                        pa.ListArray.from_arrays(
                            pa.array(np.arange(0, sketch.size + 1, width, dtype=np.int32)), pa.array(sketch.ravel())
                        ),
                    ],
                    names=["doc_id", "digest", "bands", "sketch"],
                )

    return run


def _shingle_sets(wanted: np.ndarray, words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(may_hold(wanted, batch.column(1).to_numpy())))
            for part in row_slices(batch, "text"):
                elements, weights, begin = weighted_shingles(part.column(2), words)
                offsets = pa.array(begin.astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0),
                        pa.ListArray.from_arrays(offsets, pa.array(elements.view(np.int64))),
                        pa.ListArray.from_arrays(offsets, pa.array(weights.astype(np.int32))),
                    ],
                    names=["doc_id", "shingles", "weights"],
                )

    return run


def _alike(a: np.ndarray, wa: np.ndarray, b: np.ndarray, wb: np.ndarray, min_similarity: float) -> bool:
    """Whether two weighted sets, in order of their elements, reach a weighted Jaccard similarity."""
    spot = np.minimum(np.searchsorted(b, a), len(b) - 1)
    both = np.minimum(wa, wb[spot])[b[spot] == a].sum()
    return both >= min_similarity * (wa.sum() + wb.sum() - both)


def _similar(min_similarity: float):
    """Keep the pairs whose weighted Jaccard similarity reaches the limit."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [
                (c.offsets.to_numpy(), c.values.to_numpy().view(kind))
                for c, kind in zip(batch.columns[2:], (np.uint64, np.int32, np.uint64, np.int32))
            ]
            good = np.zeros(batch.num_rows, dtype=bool)
            for i in range(batch.num_rows):
                good[i] = _alike(*(values[at[i] : at[i + 1]] for at, values in sets), min_similarity)
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(good))

    return run


def _sets_of(texts: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """(doc_id, shingles, weights) of the documents ``ids``, and of a few others; only these texts are moved."""
    return texts.select("doc_id", spot_of("doc_id").alias("spot"), "text").mapInArrow(
        _shingle_sets(id_filter(ids, spot_of("id")), words), "doc_id long, shingles array<long>, weights array<int>"
    )


def _verified(texts: DataFrame, pairs: DataFrame, words: int, min_similarity: float) -> DataFrame:
    """The pairs (a, b) whose texts are similar enough."""
    pairs = staged(pairs, "candidates")
    ends = pairs.select(F.col("a").alias("id")).unionByName(pairs.select(F.col("b").alias("id")))
    sets = staged(_sets_of(texts, ends, words), "shingles")
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa"), F.col("weights").alias("wa"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb"), F.col("weights").alias("wb"))
    joined = pairs.join(left, "a").join(right, "b").select("a", "b", "sa", "wa", "sb", "wb")
    return staged(joined.mapInArrow(_similar(min_similarity), "a long, b long"), "links")


def _compare_block(sketch_limit: int, min_similarity: float):
    """One link (a, b) for each document of a block that is similar to one of another group."""

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, side = table["doc_id"].to_numpy(), table["side"].to_numpy()
        _, group = np.unique(table["root"].to_numpy(), return_inverse=True)
        sketches = table["sketch"].chunk(0)
        sketches = sketches.flatten().to_numpy().view(np.uint64).reshape(len(ids), -1)
        found = [table[name].chunk(0) for name in ("shingles", "weights")]
        (at, elements), (_, weights) = ((c.offsets.to_numpy(), c.values.to_numpy()) for c in found)
        elements = elements.view(np.uint64)
        inside = table["i"][0] == table["j"][0]
        links = []
        for x in range(len(ids)):
            apart = np.bitwise_count(sketches[x] ^ sketches[x + 1 :]).sum(axis=1, dtype=np.int64)
            possible = (apart <= sketch_limit) & (inside | (side[x] != side[x + 1 :]))
            for y in np.flatnonzero(possible) + x + 1:
                if group[x] != group[y]:
                    p, q = slice(at[x], at[x + 1]), slice(at[y], at[y + 1])
                    if _alike(elements[p], weights[p], elements[q], weights[q], min_similarity):
                        links.append((ids[x], ids[y]))
                        group[group == group[y]] = group[x]
        a, b = np.array(links, dtype=np.int64).reshape(-1, 2).T
        return pa.table({"a": a, "b": b})

    return run


def _links_in_families(
    texts: DataFrame, members: DataFrame, sketches: DataFrame, words: int, sketch_limit: int, min_similarity: float
) -> DataFrame:
    """Links (a, b) between groups that share buckets; ``members`` has doc_id, bucket and root (the group).

    Buckets with common members make a family.  It is dealt to blocks, and every two blocks meet in one
    task, so that neither pairs nor a whole family are ever held together.
    """
    meetings = members.join(members.groupBy("bucket").agg(F.min("doc_id").alias("b")), "bucket").select(F.col("doc_id").alias("a"), "b")
    placed = with_component(members.select("doc_id", "root").distinct(), "doc_id", meetings, "family")
    placed = staged(placed, "families")
    sets = _sets_of(texts, placed.select(F.col("doc_id").alias("id")), words)
    sized = staged(placed.join(sketches, "doc_id").join(sets, "doc_id"), "family-members")
    blocks = F.greatest(F.count("*") / BLOCK, F.sum(F.size("shingles")) / BLOCK_SHINGLES)
    parts = sized.groupBy("family").agg(F.ceil(blocks).cast("int").alias("parts"))
    dealt = sized.join(parts, "family").withColumn("side", F.pmod(F.xxhash64("doc_id"), "parts").cast("int"))
    copies = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "doc_id", "root", "sketch", "shingles", "weights", "side", "family",
        F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"),
    )
    compare = _compare_block(sketch_limit, min_similarity)
    return staged(copies.groupBy("family", "i", "j").applyInArrow(compare, "a long, b long"), "family-links")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """The class of every document: (doc_id, class_id, kept).

    Documents are linked when their texts are equal or their weighted shingle sets have at least
    ``min_similarity``.  ``class_id`` is the smallest doc_id that links reach, and only that
    document is ``kept``.  Texts that are null or white space link with nothing; texts too short
    for a shingle link with equal texts only.  Rows that repeat a doc_id count as one document and
    return one row.  Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    digest = F.when(F.col("text").rlike(r"\S"), F.unhex(F.md5("text")))
    signed = staged(
        texts.select("doc_id", digest.alias("digest"), "text").mapInArrow(
            _sign(shingle_words, bands, band_rows),
            "doc_id long, digest binary, bands array<long>, sketch array<long>",
        ),
        "signatures",
    )
    # Equal texts have equal signatures: one of them stands for all from here on.
    distinct = staged(
        signed.where("digest is not null")
        .groupBy("digest")
        .agg(F.min("doc_id").alias("doc_id"), *(F.first(c).alias(c) for c in ("bands", "sketch"))),
        "distinct-texts",
    )
    members = distinct.select("doc_id", F.posexplode("bands").alias("band", "bucket"))
    sizes = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = staged(members.join(sizes, "bucket").select("doc_id", "band", "bucket", "n"), "shared-buckets")
    # The text that most others were copied from shares the most buckets with them.
    fame = shared.groupBy("doc_id").agg(F.sum("n").alias("fame"))
    leaders = shared.join(fame, "doc_id").groupBy("bucket").agg(
        F.max_by("doc_id", F.struct("fame", -F.col("doc_id"))).alias("leader")
    )
    starred = shared.join(leaders, "bucket").where("doc_id <> leader")
    pairs = starred.select(F.least("doc_id", "leader").alias("a"), F.greatest("doc_id", "leader").alias("b"))
    links = _verified(texts, pairs.distinct(), shingle_words, min_similarity)

    # Buckets whose members are still in several groups may hide links between those groups.
    placed = staged(with_component(shared.drop("n"), "doc_id", links, "root"), "grouped-buckets")
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    apart = staged(placed.join(mixed.select("bucket"), "bucket").select("doc_id", "bucket", "root"), "open-buckets")
    limit = _sketch_limit(bands * band_rows, min_similarity)
    links = links.unionByName(
        _links_in_families(texts, apart, distinct.select("doc_id", "sketch"), shingle_words, limit, min_similarity)
    )

    classes = with_component(distinct.select("doc_id", "digest"), "doc_id", links, "class_id")
    return (
        signed.select("doc_id", "digest")
        .join(classes.select("digest", "class_id"), "digest", "left")
        .groupBy("doc_id")
        .agg(F.min(F.coalesce("class_id", "doc_id")).alias("class_id"))
        .withColumn("kept", F.col("class_id") == F.col("doc_id"))
    )
