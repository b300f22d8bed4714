"""Vectorised Viterbi decoding of word labels for a batch of texts, with a fixed penalty per label switch.

The Viterbi recursion is sequential, so the words are split into lanes that are processed in lockstep as arrays.
Each lane starts from a zero state and is recomputed from the previous lane's final state until the initial
states converge. Scores are integers and the effect of the initial state fades quickly, so this takes about two
passes and matches the sequential result exactly.
"""

from __future__ import annotations

import numpy as np

LANE_WORDS = 256


def viterbi_decode(
    scores: np.ndarray, offsets: np.ndarray, penalty: int, lane_words: int = LANE_WORDS
) -> np.ndarray:
    """Return each word's label on the best path, given integer ``scores`` of shape ``(n_words, n_labels)``.

    Text ``i`` spans words ``offsets[i]:offsets[i + 1]``. Ties prefer not switching, and then the lowest label.
    """
    relative_scores = _relative_path_scores(scores, offsets, penalty, lane_words)
    best_labels = relative_scores.argmax(axis=1)
    # The best path to a label switches after a word where that label trails the best by more than the penalty.
    switch_points = np.concatenate(
        [[-1], np.flatnonzero((relative_scores < -penalty).T)]
    )
    non_empty_texts = np.flatnonzero(np.diff(offsets))
    text_starts = offsets[non_empty_texts]
    current_ends = offsets[non_empty_texts + 1] - 1
    is_span_end = np.zeros(len(scores), bool)
    while len(current_ends):
        is_span_end[current_ends] = True
        label_offsets = best_labels[current_ends] * len(scores)
        previous_ends = (
            switch_points[
                np.searchsorted(switch_points, label_offsets + current_ends) - 1
            ]
            - label_offsets
        )
        text_starts, current_ends = (
            text_starts[previous_ends >= text_starts],
            previous_ends[previous_ends >= text_starts],
        )
    span_ends = np.flatnonzero(is_span_end)
    return np.repeat(best_labels[span_ends], np.diff(span_ends, prepend=-1))


def _relative_path_scores(
    scores: np.ndarray, offsets: np.ndarray, penalty: int, lane_words: int
) -> np.ndarray:
    """Return the score of the best path ending at each word and label, minus the maximum at that word."""
    n_words, n_labels = scores.shape
    n_lanes = n_words // lane_words + 1
    padded = np.zeros((n_lanes * lane_words, n_labels), np.int32)
    padded[:n_words] = scores
    carry_mask = np.ones(n_lanes * lane_words, np.int32)
    carry_mask[offsets] = 0
    emission_scores = padded.reshape(n_lanes, lane_words, n_labels).transpose(1, 2, 0)
    carry_mask = carry_mask.reshape(n_lanes, lane_words).T
    relative_scores = np.empty(emission_scores.shape, np.int32)
    initial_states = np.zeros((n_labels, n_lanes), np.int32)
    active_lanes = np.arange(n_lanes)
    while len(active_lanes):
        state = initial_states[:, active_lanes]
        lane_scores = emission_scores.take(active_lanes, axis=2)
        for step_scores, carry in zip(lane_scores, carry_mask[:, active_lanes]):
            step_scores += state * carry
            step_scores -= step_scores.max(axis=0)
            state = np.maximum(step_scores, -penalty)
        relative_scores[:, :, active_lanes] = lane_scores
        final_states = np.maximum(relative_scores[-1, :, :-1], -penalty)
        active_lanes = 1 + np.flatnonzero(
            (initial_states[:, 1:] != final_states).any(axis=0)
        )
        initial_states[:, 1:] = final_states
    return relative_scores.transpose(2, 0, 1).reshape(-1, n_labels)[:n_words]
