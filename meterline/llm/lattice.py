"""Represent a SentencePiece model as a lattice in which a text's encoding is the highest-scoring path.

For a unigram model this holds by definition. A BPE model has no path scores, but a sequence of pieces is a BPE encoding
if and only if each adjacent pair is the BPE encoding of its own text (Berglund and van der Merwe, 2023). The BPE
lattice therefore allows only transitions between such pairs, and the one remaining path is what the merges would give.
"""

from __future__ import annotations

import math
from collections import defaultdict
from functools import reduce
from itertools import pairwise

import numpy as np
from sentencepiece.sentencepiece_model_pb2 import ModelProto, TrainerSpec

# The piece covering the character before a given position, and that piece's end offset.
State = tuple[str, int]

_UNKNOWN_PENALTY = 10.0
_MAX_CACHED_PAIRS = 1_000_000


class Lattice:
    """The segmentation lattice over a model's pieces, with their whitespace markers replaced by spaces.

    A barrier is a position that no piece can span: either end of the text, or between two characters that are not
    adjacent in any piece. Paths on either side are independent, so a barrier has a single state with an empty piece.
    """

    def __init__(self, model: ModelProto) -> None:
        pieces = {
            entry.piece.replace("▁", " "): entry.score
            for entry in model.pieces
            if entry.type == entry.NORMAL
        }
        self.neighbours = {
            piece[pos : pos + 2] for piece in pieces for pos in range(len(piece) - 1)
        }
        self.longest = max(map(len, pieces))
        self._merging = model.trainer_spec.model_type == TrainerSpec.BPE
        self._priorities = pieces
        self._unknown = (
            -1.0 if self._merging else min(pieces.values()) - _UNKNOWN_PENALTY
        )
        # Prefix table: maps a piece to (piece, score), and a prefix that is not itself a piece to an empty tuple.
        self._entries = {
            piece[:length]: () for piece in pieces for length in range(1, len(piece))
        }
        self._entries.update(
            {
                piece: (piece, -1.0 if self._merging else score)
                for piece, score in pieces.items()
            }
        )
        self._histories: dict[str, list[tuple[float, str, str]]] = {}
        self._may_follow: dict[str, dict[str, bool]] = defaultdict(dict)
        self._pairs = 0

    def is_barrier(self, text: str, pos: int) -> bool:
        return pos == 0 or text[pos - 1 : pos + 1] not in self.neighbours

    def states(self, text: str, pos: int) -> list[State]:
        """Return the possible states at a position. They depend only on the `longest` characters on either side."""
        if self.is_barrier(text, pos):
            return [("", pos)]
        starts = range(max(pos - self.longest, 0), pos)
        candidates = [
            (piece, start + len(piece))
            for start in starts
            for piece, _ in self._pieces_at(text, start)
        ]
        return [(piece, end) for piece, end in candidates if end >= pos]

    def transfer(self, text: str, start: int, stop: int) -> np.ndarray:
        """Return the matrix of best scores from each state at `start` to each at `stop`, with -inf if unreachable."""
        start_states = self.states(text, start)
        best_scores: dict[int, dict[str, np.ndarray]] = defaultdict(dict)
        for (piece, end), scores in zip(
            start_states, np.where(np.eye(len(start_states)), 0.0, -np.inf)
        ):
            best_scores[end][piece] = scores
        for pos in range(start, stop):
            if incoming := best_scores.pop(pos, None):
                for piece, score in self._pieces_at(text, pos):
                    if prev_scores := [
                        scores
                        for prev_piece, scores in incoming.items()
                        if self._follows(prev_piece, piece)
                    ]:
                        best_scores[pos + len(piece)][piece] = (
                            reduce(np.maximum, prev_scores) + score
                        )
        unreachable = np.full(len(start_states), -np.inf)
        if self.is_barrier(text, stop):
            return reduce(np.maximum, best_scores[stop].values(), unreachable)[:, None]
        return np.column_stack(
            [
                best_scores[end].get(piece, unreachable)
                for piece, end in self.states(text, stop)
            ]
        )

    def best_path(
        self, text: str, start_state: State, stop: int, end_state: State
    ) -> list[str]:
        """Return the pieces that start after `start_state` and before `stop` on the Viterbi path to `end_state`."""
        trellis: list[dict[str, tuple[float, str | None]]] = [
            {} for _ in range(start_state[1], len(text) + 1)
        ]
        trellis[0][start_state[0]] = (0.0, None)
        for pos, incoming in enumerate(trellis[: max(stop - start_state[1], 0)]):
            pieces = self._pieces_at(text, start_state[1] + pos) if incoming else ()
            for prev_piece, (path_score, _) in incoming.items():
                cached_transitions = self._may_follow[prev_piece]
                for piece, score in pieces:
                    if (allowed := cached_transitions.get(piece)) or (
                        allowed is None and self._follows(prev_piece, piece)
                    ):
                        best_at_end = trellis[pos + len(piece)]
                        if (
                            piece not in best_at_end
                            or path_score + score > best_at_end[piece][0]
                        ):
                            best_at_end[piece] = (path_score + score, prev_piece)

        pos, path = end_state[1] - start_state[1], []
        piece = end_state[0] or max(
            trellis[pos], key=lambda candidate: trellis[pos][candidate][0]
        )
        while (prev_piece := trellis[pos][piece][1]) is not None:
            path.append(piece)
            pos, piece = pos - len(piece), prev_piece
        return path[::-1]

    def _pieces_at(self, text: str, start: int) -> list[tuple[str, float]]:
        """Return the pieces that begin at `start`, with their scores. An unknown character is its own piece."""
        get_entry = self._entries.get
        matches = [get_entry(text[start]) or (text[start], self._unknown)]
        for end in range(start + 2, len(text) + 1):
            if entry := get_entry(text[start:end]):
                matches.append(entry)
            elif entry is None:
                break
        return matches

    def _follows(self, prev_piece: str, piece: str) -> bool:
        allowed = self._may_follow[prev_piece].get(piece)
        if allowed is None:
            self._pairs += 1
            if self._pairs % _MAX_CACHED_PAIRS == 0:
                self._may_follow.clear()
            allowed = self._may_follow[prev_piece][piece] = (
                not self._merging or self._stay_apart(prev_piece, piece)
            )
        return allowed

    def _stay_apart(self, left: str, right: str) -> bool:
        """Replay both pieces' merges in priority order and check that no merge across their boundary applies first."""
        left_history = self._history(left)
        right_history = self._history(right)
        if right_history[-1][1] != right or not left:
            return right_history[-1][1] == right
        left_index = right_index = 0
        while True:
            (left_priority, _, left_symbol), (right_priority, right_symbol, _) = (
                left_history[left_index],
                right_history[right_index],
            )
            boundary_priority = self._priorities.get(
                left_symbol + right_symbol, -math.inf
            )
            if (
                boundary_priority > left_priority
                and boundary_priority >= right_priority
            ):
                return False
            if left_priority == right_priority == -math.inf:
                return True
            if left_priority >= right_priority:
                left_index += 1
            else:
                right_index += 1

    def _history(self, piece: str) -> list[tuple[float, str, str]]:
        """Return (next merge priority, first symbol, last symbol) before each of a piece's merges and at the end."""
        if piece not in self._histories:
            symbols, history = list(piece) or [""], []
            while True:
                priorities = [
                    self._priorities.get(left + right, -math.inf)
                    for left, right in pairwise(symbols)
                ]
                best_priority = max(priorities, default=-math.inf)
                history.append((best_priority, symbols[0], symbols[-1]))
                if best_priority == -math.inf:
                    break
                pos = priorities.index(best_priority)
                symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
            self._histories[piece] = history
        return self._histories[piece]
