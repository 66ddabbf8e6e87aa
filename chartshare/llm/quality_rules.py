"""Quality rules that people can read, learned from labelled documents.

Each text is reduced to a few counts.  Sequential covering then learns a decision list from labelled
counts: a rule grows by the threshold that gains most, is pruned on rows it has not seen, and
takes the documents it covers out of the next rule's sight.  The list becomes one ordered
conditional expression, which Spark evaluates without Python.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartshare.llm.staging import staged
from chartshare.llm.wordscan import find_words, hash_spans, mix, row_slices, separators, shingles, texts_of

# Labelled documents of each class that are read for training.
TRAINING_ROWS = 10_000
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# A rule may reject at most this share of good documents among those it covers.
MAX_ERROR = 0.05
# A rule must cover so many bad documents, so that single odd ones teach nothing.
MIN_COVER = 5
MAX_CONDITIONS = 4
_THRESHOLDS = 200

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_digits", "n_marks"]
# What rules may test, for texts of any length.
FEATURES = {
    "chars_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "repeated_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "capitals_share": "n_capitals / greatest(word_chars, 1)",
    "digits_share": "n_digits / greatest(word_chars, 1)",
}

_SYMBOLS = separators(b"#*$%&|<>")
_CAPITALS = separators(bytes(range(ord("A"), ord("Z") + 1)))
_DIGITS = separators(b"0123456789")
_MARKS = separators(b"!?.,;:")
_LINE_FEED = separators(b"\n")


def _occurrences(row: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often each entry's hash occurs in its row, and whether it occurred there before."""
    _, first, which, count = np.unique(
        mix(row.astype(np.uint64) + np.uint64(1)) ^ hashes, return_index=True, return_inverse=True, return_counts=True
    )
    return count[which], first[which] != np.arange(len(hashes))


def _counts(column: pa.Array) -> list[np.ndarray]:
    """The columns of ``COUNTS`` for each text."""
    texts = texts_of(column)
    data, offsets = texts
    words, lines = find_words(texts), find_words(texts, _LINE_FEED)
    rows = np.arange(len(column))

    def within(places: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(places, offsets))

    runs, begin = shingles(hash_spans(data, words.start, words.end), words.first, 3)
    row = np.repeat(rows, np.diff(begin))
    often, _ = _occurrences(row, runs)
    at = (np.arange(len(runs)) - begin[row] + words.first[row])[often > 1]
    repeated = np.zeros(len(words.start), dtype=bool)
    for k in range(3):
        repeated[at + k] = True

    has_word = np.searchsorted(words.start, lines.end) > np.searchsorted(words.start, lines.start)
    start, end = lines.start[has_word], lines.end[has_word]
    _, earlier = _occurrences(np.searchsorted(offsets, start, side="right") - 1, hash_spans(data, start, end))

    # Bytes that begin a character, up to each place.
    letters = np.concatenate([[0], np.cumsum(data.view(np.int8) >= -64)])
    per_word = np.concatenate([[0], np.cumsum(letters[words.end] - letters[words.start])])
    return [
        np.diff(words.first), np.diff(per_word[words.first]), within(np.flatnonzero(_SYMBOLS[data])), within(start[earlier]),
        within(words.start[repeated]), within(start), *(within(np.flatnonzero(kind[data])) for kind in (_CAPITALS, _DIGITS, _MARKS)),
    ]


def text_counts(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """(key, and the columns of ``COUNTS``) of every whole text, each a long.

    Words are runs of characters other than ASCII white space.  ``word_chars`` counts their characters, ``n_symbols``
    those of ``#*$%&|<>`` in the text.  ``n_lines`` counts lines with a word, ``n_dup_lines`` those equal to
    an earlier one.  ``n_repeat_words`` counts words in runs of three that occur twice or more in the text.  A null text has no words.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                found = [pa.array(values.astype(np.int64)) for values in _counts(part.column(1))]
                yield pa.RecordBatch.from_arrays([part.column(0), *found], names=["id", *COUNTS])

    kind = docs.schema[key].dataType.simpleString()
    fields = ", ".join(f"{name} long" for name in COUNTS)
    return docs.select(F.col(key).alias("id"), "text").mapInArrow(run, f"id {kind}, {fields}").withColumnRenamed("id", key)


class Condition(NamedTuple):
    """A feature is at least, or else below, a threshold."""

    feature: str
    at_least: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>=' if self.at_least else '<'} {self.threshold:.6g}"

    def holds(self, rows: dict[str, np.ndarray]) -> np.ndarray:
        return (rows[self.feature] >= self.threshold) == self.at_least

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value >= self.threshold if self.at_least else value < self.threshold


Rule = tuple[Condition, ...]


def _covered(rule: Rule, rows: dict[str, np.ndarray], among: np.ndarray) -> np.ndarray:
    for condition in rule:
        among = among & condition.holds(rows)
    return among


def _best_condition(rows: dict[str, np.ndarray], bad: np.ndarray, among: np.ndarray) -> tuple[float, Condition | None]:
    """The condition that gains most information about the bad rows it keeps."""
    some_bad = bad[among]
    base = np.log2(some_bad.mean())
    best: tuple[float, Condition | None] = (1e-9, None)
    for feature, values in rows.items():
        values = values[among]
        order = np.argsort(values, kind="stable")
        values, below = values[order], np.concatenate([[0], np.cumsum(some_bad[order])])
        # Between two different values; many of them are thinned out evenly.
        cuts = np.flatnonzero(values[1:] > values[:-1]) + 1
        cuts = cuts[:: max(1, len(cuts) // _THRESHOLDS)]
        for at_least in (True, False):
            hits = below[-1] - below[cuts] if at_least else below[cuts]
            size = len(values) - cuts if at_least else cuts
            gain = hits * (np.log2(np.maximum(hits, 1e-9) / np.maximum(size, 1)) - base)
            if len(gain) and gain.max() > best[0]:
                at = cuts[gain.argmax()]
                best = float(gain.max()), Condition(feature, at_least, float(values[at - 1] + values[at]) / 2)
    return best


def learn_rules(rows: dict[str, np.ndarray], bad: np.ndarray) -> list[Rule]:
    """Rules for bad rows, in order; two of three rows grow them and the third prunes them."""
    left = np.ones(len(bad), dtype=bool)
    grows = np.arange(len(bad)) % 3 != 2
    rules: list[Rule] = []
    while (bad & left & grows).sum() >= MIN_COVER:
        rule: Rule = ()
        among = left & grows
        while len(rule) < MAX_CONDITIONS and not bad[among].all():
            _, condition = _best_condition(rows, bad, among)
            if condition is None:
                break
            rule += (condition,)
            among = among & condition.holds(rows)

        def worth(size: int) -> float:
            seen = _covered(rule[:size], rows, left & ~grows)
            return (2 * bad[seen].sum() - seen.sum()) / max(seen.sum(), 1)

        rule = rule[: max(range(1, len(rule) + 1), key=worth, default=0)]
        covered = _covered(rule, rows, left)
        if not rule or bad[covered].sum() < MIN_COVER or (~bad[covered]).mean() > MAX_ERROR:
            break
        rules.append(rule)
        left &= ~covered
    return rules


def first_rule(rules: list[Rule]) -> Column:
    """The first rule that rejects a row of ``COUNTS``, in words; null if none does."""
    chain = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        test = F.lit(True)
        for condition in rule:
            test = test & condition.column()
        chain = chain.when(test, F.lit(" and ".join(map(str, rule))))
    return chain


def judge_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Return doc_id, the columns of ``COUNTS``, base_failed, kept and the ``rule`` that rejected a document.

    ``base_failed`` marks texts with fewer than 50 words, or of whose words over half are in repeated runs.
    They are not kept.  The others are judged by rules learned from ``labels`` (doc_id, quality: 1 good, 0 bad), of
    which a hash picks up to ``training_rows`` of each class.  Without labels of both classes all others are kept.
    Rows that repeat an id return one by one; null texts fail.  Other columns are ignored.
    """
    counts = staged(text_counts(docs), "text-counts")
    fails = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    features = [F.expr(value).alias(name) for name, value in FEATURES.items()]
    known = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", "quality")
    # Documents that the base rule rejects need no further rule.
    labelled = counts.where(~fails).join(known, "doc_id").select("doc_id", "quality", *features)
    parts = [
        labelled.where(F.col("quality") == quality).orderBy(F.xxhash64("doc_id"), *FEATURES).limit(training_rows).toPandas()
        for quality in (0, 1)
    ]
    bad = np.repeat([True, False], [len(part) for part in parts])
    rows = {name: np.concatenate([part[name].to_numpy(float) for part in parts]) for name in FEATURES}
    rules = learn_rules(rows, bad) if all(len(part) for part in parts) else []
    return counts.select("doc_id", *COUNTS, fails.alias("base_failed"), first_rule(rules).alias("rule")).withColumn(
        "kept", ~F.col("base_failed") & F.col("rule").isNull()
    )
