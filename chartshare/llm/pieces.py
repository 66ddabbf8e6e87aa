"""The lattice of vocabulary pieces over texts, for piece encoding and language models.

A SentencePiece vocabulary becomes an Aho-Corasick automaton with a dense transition
table.  Texts are cut into units at places that no piece can span (two neighbouring
bytes that never stand side by side inside a piece), so every question about a text's
segmentations is answered unit by unit, once for each distinct unit of a slice.  The
automaton runs over all distinct units at the same time, one byte position after another.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np

from chartshare.llm.wordscan import Texts, hash_spans

VOCABULARY_FILE = "piece_bpe_32k.model"
# Cells of the dynamic programme that are held at a time.
_CELLS = 400_000


def vocabulary(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the one in the folder that TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return file.read()


class Pieces:
    """Pieces with byte surfaces, ids and log probabilities, and the automaton over them.

    The first 256 entries are the single bytes that spell what no piece covers.  Vocabularies
    whose scores are merge ranks get Zipf probabilities, log p = -log(1 + rank) up to a constant.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        source = SentencePieceProcessor(model_proto=model)
        every = range(source.get_piece_size())
        spelled = [i for i in every if source.is_byte(i)]
        if len(spelled) != 256:
            raise ValueError("the vocabulary has no pieces for single bytes")
        whole = [i for i in every if not (source.is_byte(i) or source.is_control(i) or source.is_unknown(i))]
        self.surfaces = [bytes([b]) for b in range(256)]
        self.surfaces += [source.id_to_piece(i).replace("▁", " ").encode() for i in whole]
        self.ids = np.array(spelled + whole, dtype=np.int32)
        scores = np.array([source.get_score(i) for i in whole])
        if (scores == np.round(scores)).all():
            weights = 1 / (1 - scores)
            scores = np.log(weights / weights.sum())
        self.scores = np.concatenate([np.full(256, scores.min() - 10), scores])
        self.lengths = np.array([len(s) for s in self.surfaces], dtype=np.int64)
        self._build()

    def _build(self) -> None:
        children: list[dict[int, int]] = [{}]
        levels: list[list[tuple[int, int, int]]] = []
        ends = {}
        together = np.zeros((256, 256), dtype=bool)
        for piece, surface in enumerate(self.surfaces):
            if piece < 256:
                continue
            node = 0
            for depth, byte in enumerate(surface):
                if byte not in children[node]:
                    children[node][byte] = len(children)
                    if depth == len(levels):
                        levels.append([])
                    levels[depth].append((node, byte, len(children)))
                    children.append({})
                node = children[node][byte]
            ends[node] = piece
            bytes_ = np.frombuffer(surface, np.uint8)
            together[bytes_[:-1], bytes_[1:]] = True
        n = len(children)
        self.spannable = together
        self.step = np.zeros((n, 256), dtype=np.int32)
        #: The piece that ends in a state, or -1; and the next shorter state in which one ends, or 0.
        self.piece = np.full(n, -1, dtype=np.int32)
        self.piece[list(ends)] = list(ends.values())
        self.shorter = np.zeros(n, dtype=np.int32)
        suffix = np.zeros(n, dtype=np.int32)
        for level in levels:
            node, byte, child = np.array(level).T
            if node[0] != 0:
                suffix[child] = self.step[suffix[node], byte]
            # A suffix is shorter than its state, so its row is complete once this level's nodes have children.
            self.step[node, byte] = child
            self.step[child] = self.step[suffix[child]]
            self.shorter[child] = np.where(self.piece[suffix[child]] >= 0, suffix[child], self.shorter[suffix[child]])

    def units(self, texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct units (start, length), and for all texts their units in order and where each text's begin."""
        data, offsets = texts
        cut = np.ones(len(data), dtype=bool)
        cut[1:] = ~self.spannable[data[:-1], data[1:]]
        cut[offsets[:-1][offsets[:-1] < len(data)]] = True
        start = np.flatnonzero(cut)
        end = np.append(start[1:], len(data))[: len(start)]
        _, at, which = np.unique(hash_spans(data, start, end), return_index=True, return_inverse=True)
        return start[at], (end - start)[at], which, np.searchsorted(start, offsets)

    def batches(self, length: np.ndarray, width: int = 1) -> Iterator[np.ndarray]:
        """Groups of units, longest first, whose programmes of ``width`` numbers a cell fit in memory."""
        order = np.argsort(-length, kind="stable")
        at = 0
        while at < len(order):
            size = max(1, _CELLS // (width * (int(length[order[at]]) + 1)))
            yield order[at : at + size]
            at += size

    def endings(self, data: np.ndarray, start: np.ndarray, length: np.ndarray) -> Iterator[tuple]:
        """For each position, the pieces that end there: (position, rows still running, [(rows, pieces), ...]).

        Units come longest first.  Following the output links lists the pieces from long to short.
        """
        state = np.zeros(len(start), dtype=np.int32)
        for i in range(int(length[0]) if len(length) else 0):
            running = int(np.searchsorted(-length, -i, side="left"))
            state = self.step[state[:running], data[start[:running] + i]]
            hit = np.where(self.piece[state] >= 0, state, self.shorter[state])
            rows, found = np.flatnonzero(hit), []
            hit = hit[rows]
            while len(rows):
                found.append((rows, self.piece[hit]))
                hit = self.shorter[hit]
                rows, hit = rows[hit > 0], hit[hit > 0]
            yield i, running, found


@lru_cache(maxsize=1)
def pieces(model: bytes) -> Pieces:
    """The automaton of a vocabulary, built once for each worker process."""
    return Pieces(model)
