"""A linear-chain conditional random field (CRF) that labels each line of a text as good or bad.

A label sequence's score is the sum of the weighted features of its good lines, plus `coupling` for each pair of
adjacent lines with the same label. With binary labels, each forward or backward message is a single log-odds value.
"""

from typing import NamedTuple

import numpy as np

from txnscore.llm.kernels.text import Texts, byte_class

_IS_SENTENCE_MARK = byte_class(b".,;:'\"?()-")
_IS_FINAL_MARK = byte_class(b'.?!"')
_TRAINING_STEPS = 120
_PENALTY = 1.0


def split_lines(texts: Texts) -> tuple[Texts, np.ndarray]:
    """Return the lines, including trailing newlines, and each text's line offsets. An empty text has one line."""
    newlines = np.flatnonzero(texts.data == ord("\n"))
    lines = Texts(texts.data, np.sort(np.concatenate([texts.bounds, newlines + 1])))
    return lines, np.searchsorted(newlines, texts.bounds) + np.arange(len(texts.bounds))


def line_features(lines: Texts) -> np.ndarray:
    """Compute per-line features: length, byte and word class ratios, initial capital and terminal punctuation."""
    n_bytes = np.diff(lines.bounds)
    is_letter = lines.is_letter()
    is_space = lines.is_space()
    is_upper = lines.between("A", "Z")
    is_digit = lines.between("0", "9")
    is_symbol = ~(is_letter | is_space | is_digit)
    is_punctuation = np.zeros_like(is_symbol)
    is_punctuation[is_symbol] = _IS_SENTENCE_MARK[lines.data[is_symbol]]

    words = lines.runs(~is_space)
    line_indices = words.owners()
    n_words = np.diff(words.bounds)
    # Put the line index in the high bits so that sorting keeps words grouped by line.
    keys = line_indices << 32 | (words.hashes() >> np.uint64(32)).view(np.int64)
    is_adjacent_duplicate, is_duplicate = (
        np.diff(values, prepend=-1) == 0 for values in (keys, np.sort(keys))
    )
    starts_upper, ends_sentence = (np.zeros(len(n_words)) for _ in range(2))
    first_words = words.bounds[:-1][n_words > 0]
    last_words = words.bounds[1:][n_words > 0] - 1
    starts_upper[n_words > 0] = is_upper[words.starts[first_words]]
    ends_sentence[n_words > 0] = _IS_FINAL_MARK[
        lines.data[words.starts[last_words] + words.lengths[last_words] - 1]
    ]

    # Smooth the ratios, which are unreliable on short lines.
    word_masks = (
        is_adjacent_duplicate,
        is_duplicate,
        words.lengths <= 3,
        words.lengths > 20,
        ~is_letter[words.starts],
    )
    ratios = [
        lines.tally(mask) / (n_bytes + 20)
        for mask in (is_upper, is_digit, is_punctuation, is_symbol & ~is_punctuation)
    ]
    ratios += [
        np.bincount(line_indices[mask], minlength=len(n_words)) / (n_words + 4)
        for mask in word_masks
    ]
    return np.column_stack(
        [
            np.log1p(n_bytes),
            n_words / (n_bytes + 20),
            starts_upper,
            ends_sentence,
            *ratios,
        ]
    )


def _add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append a bias term, the previous and next lines' features, and indicators for whether those lines exist."""
    current = np.column_stack([features, np.ones(len(features))])
    previous = np.roll(current, 1, axis=0)
    following = np.roll(current, -1, axis=0)
    previous[offsets[:-1]] = following[offsets[1:] - 1] = 0
    return np.hstack([current, previous, following])


def forward_backward(
    scores: np.ndarray, coupling: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's probability of being good and of sharing the previous line's label (0 for first lines)."""
    lengths = np.diff(offsets)
    longest_first = np.argsort(-lengths)
    first_lines = offsets[:-1][longest_first]
    last_lines = offsets[1:][longest_first] - 1
    active_counts = np.searchsorted(
        -lengths[longest_first], -np.arange(1, lengths.max())
    )
    forward = np.zeros(len(scores))
    backward = np.zeros(len(scores))

    def compute_message(log_odds: np.ndarray) -> np.ndarray:
        return np.logaddexp(log_odds + coupling, 0) - np.logaddexp(log_odds, coupling)

    for step, n_chains in enumerate(active_counts):
        forward_idx = first_lines[:n_chains] + step
        backward_idx = last_lines[:n_chains] - step
        forward[forward_idx + 1] = compute_message(
            scores[forward_idx] + forward[forward_idx]
        )
        backward[backward_idx - 1] = compute_message(
            scores[backward_idx] + backward[backward_idx]
        )

    left = np.roll(scores + forward, 1)
    right = scores + backward
    prob_same_label = _sigmoid(
        coupling + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
    )
    prob_same_label[offsets[:-1]] = 0
    return _sigmoid(scores + forward + backward), prob_same_label


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


class LineField(NamedTuple):
    """A fitted CRF. The weights apply to standardised features expanded by `_add_context_features`."""

    centres: np.ndarray
    scales: np.ndarray
    weights: np.ndarray
    coupling: float

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
    ) -> "LineField":
        """Maximise the L2-regularised likelihood of labelled sequences with Rprop, which needs no tuning."""
        centres = features.mean(axis=0)
        scales = features.std(axis=0) + 0.02
        inputs = _add_context_features((features - centres) / scales, offsets)
        same_label = labels == np.roll(labels, 1)
        same_label[offsets[:-1]] = False
        parameters, signs, step_sizes = (
            np.full(inputs.shape[1] + 1, value) for value in (0.0, 0.0, 0.05)
        )
        for _ in range(_TRAINING_STEPS):
            prob_good, prob_same_label = forward_backward(
                inputs @ parameters[:-1], parameters[-1], offsets
            )
            gradient = (
                np.append(
                    (labels - prob_good) @ inputs, (same_label - prob_same_label).sum()
                )
                - _PENALTY * parameters
            )
            sign_product = np.sign(gradient) * signs
            step_sizes *= np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1)
            signs = np.where(sign_product < 0, 0, np.sign(gradient))
            parameters += signs * step_sizes
        return cls(centres, scales, parameters[:-1], float(parameters[-1]))

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each line is good, given all lines of its text."""
        scores = (
            _add_context_features((features - self.centres) / self.scales, offsets)
            * self.weights
        ).sum(axis=1)
        return forward_backward(scores, self.coupling, offsets)[0]
