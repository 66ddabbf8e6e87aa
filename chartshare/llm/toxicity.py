"""Toxicity scores from a learned lexicon, fuzzy matching and the context of each match.

Training finds words and word stems that occur in toxic documents far more often than chance
allows.  A Levenshtein automaton for one edit is intersected with the trie of these terms; the
result is a plain transition table that reads a word byte by byte and says whether it is a
term, begins with a toxic stem, or is a misspelling.  A window around each match tells
quotation from abuse: terms between the two marks of a quotation are counted apart.  A logistic
model over the three counts gives the score.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartshare.llm.wordscan import PUNCTUATION, Texts, find_words, hash_spans, row_slices, texts_of

# The model is fitted on so many labelled documents of each class at most.
TRAINING_DOCUMENTS = 6_000
MIN_STEM, MAX_STEM = 4, 10
# Shorter words have too many neighbours one edit away.
MIN_FUZZY = 5
WINDOW_BYTES = 60
THRESHOLD = 0.7

_MISS, _FUZZY, _TERM = 0, 1, 2
_QUOTES = "“”„‟«»「」『』"


class Automaton(NamedTuple):
    """``step[state, column[byte]]`` is the next state, ``verdict[state]`` what a word that ends there is.

    Bytes that no term has share column 0.
    """

    step: np.ndarray
    verdict: np.ndarray
    column: np.ndarray


def lexicon_automaton(stems: list[str], words: list[str], min_fuzzy: int = MIN_FUZZY) -> Automaton:
    """Accept words that begin with a stem, equal a word, or are one edit away from a long enough word."""
    # Trie nodes: children by byte, whether a stem ends here, the length of a word that ends here.
    children, stem_end, word_end = [{}], [False], [0]

    def insert(term: str) -> int:
        node = 0
        for byte in term.encode():
            if byte not in children[node]:
                children[node][byte] = len(children)
                children.append({})
                stem_end.append(False)
                word_end.append(0)
            node = children[node][byte]
        return node

    for stem in stems:
        stem_end[insert(stem)] = True
    for word in words:
        word_end[insert(word)] = len(word.encode())

    letters = sorted({byte for term in [*stems, *words] for byte in term.encode()})
    column = np.zeros(256, dtype=np.int16)
    column[letters] = np.arange(1, len(letters) + 1)
    width = len(letters) + 1

    def closed(positions: set[tuple[int, int]]) -> frozenset:
        """With what skipping one letter of a term reaches."""
        return frozenset(positions | {(child, 1) for node, edits in positions if not edits for child in children[node].values()})

    def verdict_of(positions: frozenset) -> int:
        if any(not edits and word_end[node] for node, edits in positions):
            return _TERM
        return _FUZZY if any(word_end[node] >= min_fuzzy for node, edits in positions) else _MISS

    start = closed({(0, 0)})
    # State 0 is dead, state 1 has read a stem and accepts whatever follows.
    number, order = {start: 2}, [start]
    step, verdict = [np.zeros(width, np.int32), np.ones(width, np.int32)], [_MISS, _TERM]
    for positions in order:
        row = np.zeros(width, dtype=np.int32)
        verdict.append(verdict_of(positions))
        # A replaced or an added letter may be any byte.
        anywhere = {(child, 1) for node, edits in positions if not edits for child in children[node].values()}
        anywhere |= {(node, 1) for node, edits in positions if not edits}
        following: dict[int, set] = {}
        for node, edits in positions:
            for byte, child in children[node].items():
                following.setdefault(byte, set()).add((child, edits))
        for byte in [None, *following]:
            reached = anywhere | following.get(byte, set())
            if any(not edits and stem_end[node] for node, edits in reached):
                target = 1
            elif not reached:
                target = 0
            else:
                state = closed(reached)
                if state not in number:
                    number[state] = len(number) + 2
                    order.append(state)
                target = number[state]
            if byte is None:
                row[:] = target
            else:
                row[column[byte]] = target
        step.append(row)
    return Automaton(np.array(step), np.array(verdict, dtype=np.int8), column)


def judge_words(automaton: Automaton, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Run the automaton over all words at once and return its verdicts."""
    order = np.argsort(-length, kind="stable")
    first, size = start[order], length[order]
    state = np.full(len(order), 2, dtype=np.int32)
    for i in range(int(size[0]) if len(size) else 0):
        running = int(np.searchsorted(-size, -i, side="left"))
        alive = np.flatnonzero(state[:running] > 1)
        if not len(alive):
            break
        state[alive] = automaton.step[state[alive], automaton.column[data[first[alive] + i]]]
    out = np.empty(len(order), dtype=np.int8)
    out[order] = automaton.verdict[state]
    return out


def plain_text(text: Column) -> Column:
    """Lower case, with every double quotation mark as ``"`` and other signs outside ASCII as spaces."""
    straight = F.translate(F.lower(text), _QUOTES, '"' * len(_QUOTES))
    return F.regexp_replace(straight, r"[^\x00-\x7F\p{L}\p{M}\p{N}]+", " ")


def _in_quotation(texts: Texts, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether spans lie between an opening mark and its closing one, both near and in the same line.

    A line's marks open and close in turn, so words between two quotations are outside both.
    """
    lines = np.sort(np.concatenate((texts.offsets, np.flatnonzero(texts.data == ord("\n")))))
    marks = np.flatnonzero(texts.data == ord('"'))
    line = np.searchsorted(lines, start, side="right")
    after = np.searchsorted(marks, start)
    opened = (after - np.searchsorted(marks, lines[line - 1])) % 2 == 1
    marks = np.append(marks, np.iinfo(np.int64).max)
    return opened & (marks[after - 1] >= start - WINDOW_BYTES) & (marks[after] < np.minimum(lines[line], end + WINDOW_BYTES))


def term_counts(automaton: Automaton, column: pa.Array) -> np.ndarray:
    """For each plain text: terms, misspelled terms, and terms of either kind in quotation."""
    texts = texts_of(column)
    words = find_words(texts, PUNCTUATION)
    _, at, which = np.unique(hash_spans(texts.data, words.start, words.end), return_index=True, return_inverse=True)
    verdict = judge_words(automaton, texts.data, words.start[at], (words.end - words.start)[at])[which]
    hit = np.flatnonzero(verdict)
    row = np.searchsorted(words.first, hit, side="right") - 1
    quoted = _in_quotation(texts, words.start[hit], words.end[hit])
    kind = np.where(quoted, 2, np.where(verdict[hit] == _TERM, 0, 1))
    return np.bincount(row * 3 + kind, minlength=3 * len(column)).reshape(-1, 3)


def _learn_terms(sample: DataFrame) -> tuple[list[str], list[str]]:
    """Stems and words that toxic texts have and others hardly ever do."""
    word = F.explode(F.array_distinct(F.split("text", r"[^\p{L}]+")))
    words = sample.select("toxic", word.alias("word")).groupBy("word").agg(
        F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") != 1).alias("n")
    ).where(F.length("word") >= MIN_STEM).cache()
    total = words.agg(F.sum("t"), F.sum("n"), F.count("*")).first()
    if not total[0] or not total[1]:
        words.unpersist()
        return [], []
    # Of so many words, none should be in this many toxic texts and no other by chance.
    least = (math.log(total[2]) + 5) / math.log((total[0] + total[1]) / total[0])
    telling = (F.col("t") >= least) & (F.col("n") <= 0.02 * F.col("t"))
    # The bounded sample bounds how many words pass.
    found = [r.word for r in words.where(telling).collect()]
    lengths = F.sequence(F.lit(MIN_STEM), F.least(F.length("word"), F.lit(MAX_STEM)))
    begin = F.explode(F.transform(lengths, lambda k: F.substring("word", F.lit(1), k)))
    stems = words.select("t", "n", F.col("word").alias("whole"), begin.alias("word")).groupBy("word").agg(
        F.sum("t").alias("t"), F.sum("n").alias("n"), F.max_by("whole", F.struct("t", "whole")).alias("whole")
    ).where(telling)
    begins = {r.word: r.whole for r in stems.collect()}
    words.unpersist()
    shortest = [s for s in sorted(begins) if not any(s[:k] in begins for k in range(MIN_STEM, len(s)))]
    # Misspellings are looked for near whole words.  Where each ending of a stem is rare, its most frequent word counts.
    return shortest, sorted({*found, *(begins[s] for s in shortest)})


def _fit(counts: np.ndarray, toxic: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Weights of a ridge logistic regression, the constant last, by Newton's method."""
    x = np.column_stack([np.log1p(counts), np.ones(len(counts))])
    weights = np.zeros(x.shape[1])
    ridge = np.diag([0.1] * counts.shape[1] + [1e-6])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (toxic - p) - ridge @ weights
        weights += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, slope)
    return weights


def _count(automaton: Automaton):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in row_slices(batch, "text"):
                counts = term_counts(automaton, part.column(1))
                columns = [pa.array(counts[:, k].astype(np.int64)) for k in range(3)]
                yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["id", "terms", "misspelled", "quoted"])

    return run


def toxicity(docs: DataFrame, labels: DataFrame, training_documents: int = TRAINING_DOCUMENTS) -> DataFrame:
    """Score every text: (doc_id, score, predicted, terms, misspelled, quoted).

    ``labels`` has doc_id and toxic (1 or 0).  A hash of the id picks at most ``training_documents``
    of each class for training.  ``score`` is between 0 and 1, and ``predicted`` is 1 from 0.7 on.  Null
    and empty texts have no terms and get the score of such texts.  Without labels of both classes
    all scores are 0.  Each row is scored by itself, also where a doc_id repeats; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), plain_text(F.col("text")).alias("text"))
    result = "id long, terms long, misspelled long, quoted long"
    known = labels.where("toxic in (0, 1) and doc_id is not null").select(F.col("doc_id").alias("id"), "toxic")
    drawn = [known.where(F.col("toxic") == k).orderBy(F.xxhash64("id"), "id").limit(training_documents) for k in (0, 1)]
    chosen = drawn[0].unionByName(drawn[1]).dropDuplicates(["id"])
    # At most two classes of bounded size.
    sample = texts.join(F.broadcast(chosen), "id").where("text is not null")
    automaton = lexicon_automaton(*_learn_terms(sample))
    seen = sample.select("id", "text").mapInArrow(_count(automaton), result).join(F.broadcast(chosen), "id").toPandas()
    toxic = seen["toxic"].to_numpy(dtype=float)
    weights = np.array([0.0, 0, 0, -math.inf])
    if len(set(toxic)) == 2:
        weights = _fit(seen[["terms", "misspelled", "quoted"]].to_numpy(), toxic)
    sides = zip(("terms", "misspelled", "quoted"), weights)
    total = sum((F.log1p(name) * float(w) for name, w in sides), F.lit(float(weights[3])))
    return (
        texts.mapInArrow(_count(automaton), result)
        .withColumn("score", 1 / (1 + F.exp(-total)))
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
        .select(F.col("id").alias("doc_id"), "score", "predicted", "terms", "misspelled", "quoted")
    )
