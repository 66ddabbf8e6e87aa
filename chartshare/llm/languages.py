"""Language identification with unigram piece models, summed over all segmentations.

Each language has a probability for every piece of a fixed public vocabulary.  The
probability of a text is the sum over all ways to cut it into pieces, which a forward
pass over the piece lattice computes without choosing one of them.

Training counts how often each language is expected to use a piece, over all
segmentations weighted by the vocabulary's own piece frequencies.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartshare.llm.pieces import Pieces, pieces, vocabulary
from chartshare.llm.wordscan import row_slices, text_slices, texts_of

# About so many labelled texts of each language are read for training.
TRAINING_TEXTS = 2_000
UNDETERMINED = "und"
# Typical probability of one byte: scaling by it keeps sums of products near 1.
_PER_BYTE = 1 / 8
_RESCALE_EVERY = 16
# Added to every expected count, so that a piece unseen in one language rules nothing out.
_SMOOTHING = 0.1


def unit_log_probabilities(
    table: Pieces, probabilities: np.ndarray, data: np.ndarray, start: np.ndarray, length: np.ndarray
) -> np.ndarray:
    """Log probability of each unit under each column of piece probabilities."""
    models = probabilities.shape[1]
    scaled = probabilities / _PER_BYTE ** table.lengths[:, None]
    longest = int(table.lengths.max())
    out = np.zeros((len(start), models))
    for group in table.batches(length, models):
        first, size = start[group], length[group]
        sums = np.zeros((len(group), int(size[0]) + 1, models))
        sums[:, 0] = 1
        logs = size[:, None] * np.log(_PER_BYTE) + np.zeros(models)
        for i, running, found in table.endings(data, first, size):
            here = sums[:running, i] * scaled[data[first[:running] + i]]
            for rows, piece in found:
                here[rows] += sums[rows, i + 1 - table.lengths[piece]] * scaled[piece]
            sums[:running, i + 1] = here
            if i % _RESCALE_EVERY == _RESCALE_EVERY - 1:
                factor = 1 / np.maximum(here, 1e-250)
                sums[:running, max(0, i + 2 - longest) : i + 2] *= factor[:, None]
                logs[:running] -= np.log(factor)
        out[group] = logs + np.log(np.maximum(sums[np.arange(len(group)), size], 1e-300))
    return out


def expected_pieces(
    table: Pieces, data: np.ndarray, start: np.ndarray, length: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Expected use of each piece, over all segmentations, summed with each column of unit weights."""
    scaled = np.exp(table.scores) / _PER_BYTE**table.lengths
    out = np.zeros((len(table.lengths), weights.shape[1]))
    for group in table.batches(length):
        first, size = start[group], length[group]
        forward = np.zeros((len(group), int(size[0]) + 1))
        forward[:, 0] = 1
        steps = []
        for i, running, found in table.endings(data, first, size):
            found = [(np.arange(running), data[first[:running] + i].astype(np.int64)), *found]
            for rows, piece in found:
                forward[rows, i + 1] += forward[rows, i + 1 - table.lengths[piece]] * scaled[piece]
            steps.append(found)
        backward = np.zeros_like(forward)
        rows = np.arange(len(group))
        backward[rows, size] = 1 / np.maximum(forward[rows, size], 1e-300)
        for i, found in reversed(list(enumerate(steps))):
            for rows, piece in found:
                since = i + 1 - table.lengths[piece]
                onward = backward[rows, i + 1] * scaled[piece]
                backward[rows, since] += onward
                use = forward[rows, since] * onward
                for k in range(weights.shape[1]):
                    out[:, k] += np.bincount(piece, use * weights[group[rows], k], minlength=len(out))
    return out


def train(labelled: DataFrame, model: bytes, texts_per_language: int = TRAINING_TEXTS) -> tuple[list[str], np.ndarray]:
    """Languages and their piece probabilities, learned from rows of (lang, text).

    A hash of the text picks about ``texts_per_language`` rows of each language.  What reaches
    the driver is one number for each language and piece.
    """
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    sizes = labelled.groupBy("lang").agg((F.lit(float(texts_per_language)) / F.count("*")).alias("rate"))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003.0
    sample = labelled.join(F.broadcast(sizes), "lang").where(drawn < F.col("rate")).select("lang", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pieces(model)
        for batch in batches:
            for part in row_slices(batch, "text"):
                languages, code = np.unique(part.column(0).to_numpy(zero_copy_only=False), return_inverse=True)
                start, length, which, first = table.units(texts_of(part.column(1)))
                short = length <= 256  # longer ones are no words, and would overflow the sums
                weights = np.zeros((len(start), len(languages)))
                np.add.at(weights, (which, np.repeat(code, np.diff(first))), 1)
                counts = expected_pieces(table, texts_of(part.column(1)).data, start[short], length[short], weights[short])
                piece, language = np.nonzero(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(languages[language], pa.string()), pa.array(piece.astype(np.int32)), pa.array(counts[piece, language])],
                    names=["lang", "piece", "uses"],
                )

    uses = sample.mapInArrow(run, "lang string, piece int, uses double").groupBy("lang", "piece").agg(F.sum("uses").alias("uses"))
    found: pd.DataFrame = uses.toPandas()
    languages = sorted(found["lang"].unique())
    counts = np.full((len(pieces(model).lengths), len(languages)), _SMOOTHING)
    counts[found["piece"], found["lang"].map({x: i for i, x in enumerate(languages)}).astype(int)] += found["uses"]
    # Spelled bytes say how rare a character is in the vocabulary, not in a language.
    counts[:256] = _SMOOTHING
    return languages, counts / counts.sum(axis=0)


def with_language(docs: DataFrame, languages: list[str], probabilities: np.ndarray, model: bytes) -> DataFrame:
    """Add ``lang_pred`` and ``score`` to every row, from the whole text alone.

    ``score`` is the language's probability given the text, all languages being equally likely
    before.  A text that is null or has no letter is "und" with score 0.  When nothing was learned,
    all other texts are "und" too, but without a score.  Columns of these two names are replaced;
    all others are kept.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double>")
    def judge(column: pa.Array) -> pa.Array:
        table = pieces(model)
        names, scores = [], []
        for part in text_slices(column):
            texts = texts_of(part)
            start, length, which, first = table.units(texts)
            unit = unit_log_probabilities(table, probabilities, texts.data, start, length)
            row = np.repeat(np.arange(len(part)), np.diff(first))
            total = np.stack([np.bincount(row, unit[which, k], minlength=len(part)) for k in range(len(languages))], axis=1)
            share = np.exp(total - total.max(axis=1, keepdims=True))
            known = ~part.is_null().to_numpy(zero_copy_only=False)
            names.append(np.where(known, np.array(languages, dtype=object)[total.argmax(axis=1)], UNDETERMINED))
            scores.append(np.where(known, 1 / share.sum(axis=1), 0.0))
        found = [np.concatenate(x) if x else [] for x in (names, scores)]
        return pa.StructArray.from_arrays([pa.array(found[0], pa.string()), pa.array(found[1], pa.float64())], ["lang_pred", "score"])

    rows = docs.drop("lang_pred", "score")
    has_letter = F.col("text").rlike(r"\p{L}")
    if languages:
        found = judge(F.when(has_letter, F.col("text")))
    else:
        found = F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.when(has_letter, F.lit(None).cast("double")).otherwise(0.0).alias("score"))
    return rows.withColumns({"lang_pred": found["lang_pred"], "score": found["score"]})


def identify_languages(docs: DataFrame, labelled: DataFrame | None = None, model: bytes | None = None) -> DataFrame:
    """Learn from ``labelled`` (lang, text), by default the documents themselves, and label all documents."""
    model = model or vocabulary()
    languages, probabilities = train(docs if labelled is None else labelled, model)
    return with_language(docs, languages, probabilities, model)
