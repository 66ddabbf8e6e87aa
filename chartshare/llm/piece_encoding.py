"""SentencePiece encoding and decoding of whole texts.

The best segmentation of a text is found in one pass: at every position the automaton
names the pieces that end there, and each of them may improve the best score up to that
position (Viterbi).  Bytes that no piece covers are spelled with single-byte pieces, so
decoding gives back every text exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartshare.llm.pieces import Pieces, pieces, vocabulary
from chartshare.llm.wordscan import Texts, text_slices, texts_of


def best_pieces(table: Pieces, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The best segmentation of each unit: all pieces in one array, and where each unit's begin."""
    parts, counts = [], np.zeros(len(start), dtype=np.int64)
    groups = []
    for group in table.batches(length):
        first, size = start[group], length[group]
        n, width = len(group), int(size[0])
        best = np.zeros((n, width + 1))
        last = np.zeros((n, width + 1), dtype=np.int32)
        for i, running, found in table.endings(data, first, size):
            byte = data[first[:running] + i]
            best[:running, i + 1] = best[:running, i] + table.scores[byte]
            last[:running, i + 1] = byte
            for rows, piece in found:
                score = best[rows, i + 1 - table.lengths[piece]] + table.scores[piece]
                better = score > best[rows, i + 1]
                best[rows[better], i + 1] = score[better]
                last[rows[better], i + 1] = piece[better]
        chosen = np.full((n, width), -1, dtype=np.int32)
        rows, at, column = np.arange(n), size.copy(), width - 1
        while len(rows):
            piece = last[rows, at]
            chosen[rows, column] = piece
            at = at - table.lengths[piece]
            rows, at, column = rows[at > 0], at[at > 0], column - 1
        counts[group] = (chosen >= 0).sum(axis=1)
        parts.append(chosen[chosen >= 0])
        groups.append(group)
    if not groups:
        return np.empty(0, np.int32), np.zeros(1, np.int64)
    order = np.concatenate(groups)
    flat = np.concatenate(parts)
    begin = np.zeros(len(start), dtype=np.int64)
    begin[order] = np.cumsum(counts[order]) - counts[order]
    return flat[_runs(begin, counts)], np.concatenate(([0], np.cumsum(counts)))


def _runs(begin: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indexes begin[0], begin[0] + 1, ... of ``counts[0]`` entries, then those of the next run."""
    return np.arange(counts.sum()) + np.repeat(begin - np.cumsum(counts) + counts, counts)


def encode_texts(table: Pieces, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Piece numbers of all texts, and where each text's begin."""
    start, length, which, first = table.units(texts)
    found, begin = best_pieces(table, texts.data, start, length)
    counts = np.diff(begin)[which]
    ends = np.concatenate(([0], np.cumsum(counts)))
    return found[_runs(begin[:-1][which], counts)], ends[first]


def encoded(docs: DataFrame, model: bytes | None = None, into: str = "piece_ids") -> DataFrame:
    """Add ``into``, the vocabulary ids of the text's best segmentation, to every row.

    As is usual, a text is encoded with a space before its first word.  A null text has null ids, an
    empty one only the space's.  All columns are kept; a column that has the name already is replaced.
    """
    model = model or vocabulary()

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        table = pieces(model)
        values, ends = [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
        for part in text_slices(column):
            found, begin = encode_texts(table, texts_of(part))
            values.append(table.ids[found])
            ends.append(begin[1:] + ends[-1][-1])
        absent = np.append(column.is_null().to_numpy(zero_copy_only=False), False)
        return pa.ListArray.from_arrays(pa.array(np.concatenate(ends).astype(np.int32), mask=absent), pa.array(np.concatenate(values)))

    return docs.withColumn(into, encode(F.concat(F.lit(" "), "text")))


def decoded(rows: DataFrame, model: bytes | None = None, ids: str = "piece_ids", into: str = "decoded") -> DataFrame:
    """Add ``into``, the text that a column of vocabulary ids spells; null ids give null.

    Ids of control pieces and ids outside the vocabulary spell nothing.
    """
    model = model or vocabulary()

    @F.arrow_udf("binary")
    def spell(column: pa.Array) -> pa.Array:
        table = pieces(model)
        number = np.full(int(table.ids.max()) + 2, -1, dtype=np.int64)
        number[table.ids] = np.arange(len(table.ids))
        letters = np.frombuffer(b"".join(table.surfaces), dtype=np.uint8)
        begin = np.cumsum(table.lengths) - table.lengths
        texts: list[bytes | None] = []
        # About as many ids at a time as a slice of text has.
        for at in range(0, len(column), 256):
            lists = column.slice(at, 256)
            offsets = lists.offsets.to_numpy().astype(np.int64)
            values = lists.values.slice(offsets[0], offsets[-1] - offsets[0]).fill_null(-1).to_numpy()
            known = number[np.where((values >= 0) & (values < len(number)), values, -1)]
            size = np.where(known >= 0, table.lengths[known], 0)
            text = letters[_runs(begin[known], size)]
            ends = np.concatenate(([0], np.cumsum(size)))[offsets - offsets[0]]
            # The space before the first word was not part of the text.
            spaced = (np.diff(ends) > 0) & (text[np.minimum(ends[:-1], len(text) - 1)] == 32) if len(text) else False
            raw = text.tobytes()
            texts += [None if gone else raw[a:b] for gone, a, b in zip(lists.is_null().to_pylist(), ends[:-1] + spaced, ends[1:])]
        return pa.array(texts, pa.binary())

    return rows.withColumn(into, spell(F.col(ids)).cast("string"))
