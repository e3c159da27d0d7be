"""Forward-backward algorithm over all segmentations of words into subword pieces, vectorized per chunk of words."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from tieout.llm.arrays import byte_lengths, find_run_starts, iter_runs


class PieceTrie:
    """Trie for finding all occurrences of subword pieces in a byte string. The pieces must include all 256 bytes."""

    def __init__(self, pieces: Sequence[bytes]) -> None:
        prefixes = sorted(
            {piece[:length] for piece in pieces for length in range(2, len(piece) + 1)}
        )
        node_ids = {
            prefix: node_id
            for node_id, prefix in enumerate(
                [bytes([byte]) for byte in range(256)] + prefixes
            )
        }
        self.steps = pd.Index(
            [node_ids[prefix[:-1]] * 256 + prefix[-1] for prefix in prefixes],
            dtype=np.int64,
        )
        self.piece_at = np.full(len(node_ids), -1)
        self.piece_at[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))

    def occurrences(
        self, data: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Return the start offsets, end offsets and piece ids of all matches, grouped by ascending piece length."""
        matches = []
        starts = np.arange(len(data))
        nodes = data.astype(np.int64)
        while len(starts):
            ends = starts + len(matches) + 1
            piece_ids = self.piece_at[nodes]
            terminal = np.flatnonzero(piece_ids >= 0)
            matches.append((starts[terminal], ends[terminal], piece_ids[terminal]))
            transitions = self.steps.get_indexer(
                nodes * 256 + data.take(ends, mode="clip")
            )
            active = np.flatnonzero((transitions >= 0) & (ends < len(data)))
            starts = starts[active]
            nodes = transitions[active] + 256
        return matches


class Lattice:
    """Segmentation lattice for a chunk of space-prefixed words. A piece may contain a space only as its first byte.

    Nodes are byte offsets and each occurrence of a piece is an edge. A node that no edge spans is a *cut vertex*.
    All paths pass through it, so the segments between cut vertices are solved in parallel and the depth of the
    recurrence is bounded by the longest segment, regardless of word length.
    """

    def __init__(self, words: pa.Array, trie: PieceTrie) -> None:
        data = np.frombuffer(
            b" " + b" ".join(words.cast(pa.binary()).to_numpy(zero_copy_only=False)),
            np.uint8,
        )
        matches_by_length = trie.occurrences(data)
        max_ends = np.zeros(len(data) + 1, np.int64)
        for starts, ends, _ in matches_by_length:
            max_ends[starts + 1] = ends
        self.starts, self.ends, self.pieces = map(
            np.concatenate, zip(*matches_by_length)
        )
        self.is_cut = np.maximum.accumulate(max_ends) == np.arange(len(max_ends))
        self.word_at = np.repeat(np.arange(len(words)), byte_lengths(words) + 1)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood (natural log), marginalized over its segmentations."""
        forward = _compute_forward_scores(
            self.starts, self.ends, log_probs[self.pieces], self.is_cut
        )
        segment_ends = np.flatnonzero(self.is_cut)[1:]
        return np.bincount(self.word_at[segment_ends - 1], forward[segment_ends])

    def expected_uses(
        self, log_probs: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece, weighted by ``word_counts``."""
        scores = log_probs[self.pieces]
        last_node = len(self.is_cut) - 1
        forward = _compute_forward_scores(self.starts, self.ends, scores, self.is_cut)
        backward = _compute_forward_scores(
            last_node - self.ends, last_node - self.starts, scores, self.is_cut[::-1]
        )[::-1]
        prefix_scores = (
            np.where(self.is_cut, 0.0, forward)
            - backward[_find_previous_cuts(self.is_cut)]
        )
        suffix_scores = np.where(self.is_cut, 0.0, backward)
        posteriors = np.exp(
            prefix_scores[self.starts] + scores + suffix_scores[self.ends]
        )
        return np.bincount(
            self.pieces,
            posteriors * word_counts[self.word_at][self.starts],
            len(log_probs),
        )


def _find_previous_cuts(is_cut: np.ndarray) -> np.ndarray:
    return np.maximum.accumulate(np.arange(len(is_cut)) * is_cut)


def _compute_forward_scores(
    starts: np.ndarray, ends: np.ndarray, scores: np.ndarray, is_cut: np.ndarray
) -> np.ndarray:
    """Return, for each node, the log-sum-exp of the scores of all paths from the preceding cut vertex."""
    depths = ends - _find_previous_cuts(is_cut)[starts]
    order = np.argsort(depths * len(is_cut) + ends)
    # Node 0 holds the score of the empty path, so edges leaving a cut vertex are remapped to start there.
    starts = (starts * ~is_cut[starts])[order]
    ends = ends[order]
    scores = scores[order]
    run_starts = find_run_starts(ends)
    run_bounds = np.append(run_starts, len(ends))
    forward = np.zeros(len(is_cut))
    for level in iter_runs(depths[order[run_starts]]):
        edges = slice(run_bounds[level.start], run_bounds[level.stop])
        incoming_scores = forward[starts[edges]] + scores[edges]
        forward[ends[run_starts[level]]] = np.logaddexp.reduceat(
            incoming_scores, run_starts[level] - edges.start
        )
    return forward
