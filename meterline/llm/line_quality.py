"""Score document quality with a linear-chain conditional random field (CRF) that labels each line good or bad.

A line's unary score is a linear function of its own features and those of the previous and next lines. A pairwise term
rewards adjacent lines for having the same label. Forward-backward gives each line's probability of being good, and the
document's score is their length-weighted mean. The features are based on word shape, so they are language-agnostic.

Labels exist only at the document level. For training, lines inherit their document's label and documents are
concatenated into chains, so that the model also sees transitions between good and bad lines.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.llm.batches import EncodedWords, lengths_to_offsets
from meterline.llm.corpus import sample_labelled_docs
from meterline.llm.fitting import minimize_lbfgs, sigmoid
from meterline.llm.workers import map_texts

_MAX_CHAIN_LINES = 32
_LINES_PER_PASS = 512
_NUM_FEATURES = 14

# Additive smoothing: add a few typical words to every line, so that one unusual word does not dominate a short line.
_ORDINARY_WORDS, _ORDINARY_LENGTH = 4, 5

# Scale up defect features, so that L2 regularization favours them over style features when training data is scarce.
_DEFECT_FEATURE_SCALE = 3


@dataclass(frozen=True)
class LineModel:
    """CRF parameters: feature `weights` for the previous, current and next line, a `bias`, and pairwise `agreement`."""

    weights: np.ndarray
    bias: float
    agreement: float

    def score(self, docs: DataFrame) -> Column:
        """Return the expected fraction of each row's `text` that is in good lines, from 0 to 1.

        Blank lines are skipped, and null or entirely blank texts score 0. Each row, including duplicates, is scored in
        full and independently, without a shuffle. Other columns are ignored.
        """
        return map_texts(docs.sparkSession, self._scores, "double", "text")

    def line_scores(self, docs: DataFrame) -> Column:
        """Return an array per row with the probability that each non-blank line is good."""
        return map_texts(docs.sparkSession, self._line_scores, "array<double>", "text")

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each line's marginal probability of being good, for chains delimited by `offsets`."""
        unary_scores = self._evidence(features, _neighbour_indices(offsets))
        forward_messages, backward_messages = _forward_backward(
            unary_scores, self.agreement, offsets
        )
        return sigmoid(forward_messages + unary_scores + backward_messages)

    def _evidence(self, features: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        return self.bias + sum(
            (features @ weights)[indices]
            for weights, indices in zip(self.weights, neighbours)
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        lines, offsets = _split_lines(texts)
        doc_indices = np.arange(len(texts)).repeat(np.diff(offsets))
        lengths = pc.utf8_length(lines).to_numpy()
        good_chars = np.bincount(
            doc_indices,
            lengths * self.marginals(_extract_line_features(lines), offsets),
            len(texts),
        )
        return pa.array(
            np.minimum(
                good_chars
                / np.maximum(np.bincount(doc_indices, lengths, len(texts)), 1),
                1.0,
            )
        )

    def _line_scores(self, texts: pa.Array) -> pa.Array:
        lines, offsets = _split_lines(texts)
        return pa.ListArray.from_arrays(
            offsets, self.marginals(_extract_line_features(lines), offsets)
        )


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    max_lines: int = 200_000,
    penalty: float = 1.0,
) -> LineModel:
    """Fit a line model on the `text` of the `docs` for which `labels` has a `doc_id` and a `quality` of 0 or 1.

    Uses at most `max_examples` documents and `max_lines` lines in total. Features are extracted on the executors.
    Null labels are ignored. With no training examples, every line gets a probability of 0.5.
    """
    sample = sample_labelled_docs(docs, labels, F.col("quality") > 0, max_examples)
    features = map_texts(
        docs.sparkSession, _extract_document_features, "array<array<double>>", "text"
    )
    lines = sample.select(
        "draw", "label", F.posexplode(features).alias("line", "features")
    )
    table = lines.orderBy("draw", "line").limit(max_lines).toArrow()
    feature_matrix = (
        pc.list_flatten(table["features"]).to_numpy().reshape(-1, _NUM_FEATURES)
    )
    chain_offsets = np.append(
        np.arange(0, len(feature_matrix), _MAX_CHAIN_LINES), len(feature_matrix)
    )
    return fit_linear_chain_crf(
        feature_matrix, table["label"].to_numpy(), chain_offsets, penalty
    )


def fit_linear_chain_crf(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, penalty: float
) -> LineModel:
    """Fit the CRF by minimizing the negative log-likelihood plus `penalty` / 2 times the squared L2 parameter norm."""
    neighbours = _neighbour_indices(offsets)
    non_final = np.flatnonzero(neighbours[2] != neighbours[1])
    final = offsets[1:] - 1
    num_agreeing = np.count_nonzero(labels[non_final] == labels[non_final + 1])
    feature_means = features.sum(axis=0) / max(len(features), 1)
    centred = features - feature_means

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        model = LineModel(params[:-2].reshape(3, -1), *params[-2:])
        unary_scores = model._evidence(centred, neighbours)
        forward_messages, backward_messages = _forward_backward(
            unary_scores, model.agreement, offsets
        )
        forward = forward_messages + unary_scores
        backward = (unary_scores + backward_messages)[non_final + 1]
        log_normalizer = (
            np.logaddexp(model.agreement, forward[non_final]).sum()
            + np.logaddexp(0, forward[final]).sum()
        )
        agreement_logits = (
            model.agreement
            + np.logaddexp(0, forward[non_final] + backward)
            - np.logaddexp(forward[non_final], backward)
        )
        residuals = sigmoid(forward + backward_messages) - labels
        weight_gradients = [
            np.bincount(indices, residuals, len(labels)) @ centred
            for indices in neighbours
        ]
        gradient = np.concatenate(
            [
                *weight_gradients,
                [residuals.sum(), sigmoid(agreement_logits).sum() - num_agreeing],
            ]
        )
        neg_log_likelihood = (
            log_normalizer - unary_scores @ labels - model.agreement * num_agreeing
        )
        return (
            neg_log_likelihood + penalty / 2 * (params @ params),
            gradient + penalty * params,
        )

    params = minimize_lbfgs(loss_and_gradient, np.zeros(3 * features.shape[1] + 2))
    weights = params[:-2].reshape(3, -1)
    return LineModel(
        weights, float(params[-2] - (weights @ feature_means).sum()), float(params[-1])
    )


def _forward_backward(
    unary_scores: np.ndarray, agreement: float, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's forward and backward messages as log-odds of being good, vectorized over all chains."""
    reversed_messages = _forward_pass(
        unary_scores[::-1], agreement, len(unary_scores) - offsets
    )
    return _forward_pass(unary_scores, agreement, offsets), reversed_messages[::-1]


def _forward_pass(
    unary_scores: np.ndarray, agreement: float, offsets: np.ndarray
) -> np.ndarray:
    """Compute forward messages for all chains, processing long chains from several start positions at once.

    A pass that starts mid-chain is missing the earlier context. The preceding pass continues into its segment and
    corrects the messages until they are bitwise identical, so the result is exact. This converges quickly because a
    line's influence decays with distance.
    """
    is_boundary = np.zeros(len(unary_scores) + 1, bool)
    is_boundary[offsets] = True
    positions = np.union1d(
        np.flatnonzero(is_boundary[:-1]),
        np.arange(0, len(unary_scores), _LINES_PER_PASS),
    )
    messages = np.full(len(unary_scores), np.nan)
    messages[positions] = 0
    while (positions := positions[~is_boundary[positions + 1]]).size:
        log_odds = messages[positions] + unary_scores[positions]
        positions = positions + 1
        new_messages = np.logaddexp(0, log_odds + agreement) - np.logaddexp(
            agreement, log_odds
        )
        changed = new_messages != messages[positions]
        messages[positions] = new_messages
        positions = positions[changed]
    return messages


def _neighbour_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the previous, current and next index for each line, clamped to the bounds of its chain."""
    indices = np.arange(offsets[-1])
    lengths = np.diff(offsets)
    return np.clip(
        indices + np.array([[-1], [0], [1]]),
        offsets[:-1].repeat(lengths),
        offsets[1:].repeat(lengths) - 1,
    )


def _split_lines(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the non-blank lines as a flat array, and each text's offset into it."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = pc.ascii_trim_whitespace(line_lists.flatten())
    non_blank = pc.binary_length(lines).to_numpy() > 0
    return (
        lines.filter(non_blank),
        lengths_to_offsets(non_blank)[line_lists.offsets.to_numpy()],
    )


def _extract_line_features(lines: pa.Array) -> np.ndarray:
    words = EncodedWords.between_spaces(lines)
    vocab = words.distinct
    codes = words.codes
    word_counts = np.diff(words.offsets)
    word_line_ids = np.arange(len(lines)).repeat(word_counts)
    word_lengths = pc.utf8_length(vocab).to_numpy()
    is_alpha = pc.utf8_is_alpha(vocab).to_numpy(zero_copy_only=False)
    non_alpha_words = vocab.filter(~is_alpha)
    smoothed_counts = word_counts + _ORDINARY_WORDS

    def match_non_alpha(pattern: str) -> np.ndarray:
        matches = np.zeros(len(vocab), bool)
        matches[~is_alpha] = pc.match_substring_regex(
            non_alpha_words, pattern
        ).to_numpy(zero_copy_only=False)
        return matches

    def duplicate_ratio(line_ids: np.ndarray, items: np.ndarray) -> np.ndarray:
        sorted_keys = np.sort(line_ids << 32 | items & 0xFFFFFFFF)
        return (
            np.bincount(
                sorted_keys[1:][np.diff(sorted_keys) == 0] >> 32, minlength=len(lines)
            )
            / smoothed_counts
        )

    ends_sentence = match_non_alpha(r"[\pL\pN][.!?。][\"'”’»)]?$")
    is_title_case = pc.utf8_is_title(vocab).to_numpy(zero_copy_only=False)
    is_all_caps = pc.utf8_is_upper(vocab).to_numpy(zero_copy_only=False) & (
        word_lengths > 1
    )
    same_line = word_line_ids[1:] == word_line_ids[:-1]
    bigram_line_ids = word_line_ids[1:][same_line]
    left_codes = codes[:-1][same_line].astype(np.int64)
    right_codes = codes[1:][same_line]
    style_features = [
        *(
            words.sums(mask) / smoothed_counts
            for mask in (
                ~is_alpha,
                ends_sentence,
                word_lengths <= 3,
                is_title_case,
                match_non_alpha(r"\pN"),
            )
        ),
        ends_sentence[codes[words.offsets[1:] - 1]],
        duplicate_ratio(word_line_ids, codes.astype(np.int64)),
        np.log(
            (words.sums(word_lengths) + _ORDINARY_WORDS * _ORDINARY_LENGTH)
            / smoothed_counts
        )
        / 2,
        np.log(np.minimum(word_counts, 256)) / 4,
    ]
    defect_features = [
        *(
            words.sums(mask) / smoothed_counts
            for mask in (
                is_all_caps,
                match_non_alpha(r"[\pS#*%&@_/\\]|[!?]{2}"),
                match_non_alpha(r"^\PL+$"),
            )
        ),
        np.bincount(bigram_line_ids[left_codes == right_codes], minlength=len(lines))
        / smoothed_counts,
        duplicate_ratio(
            bigram_line_ids,
            np.unique(left_codes << 32 | right_codes, return_inverse=True)[1],
        ),
    ]
    return np.column_stack(
        [
            *style_features,
            *(_DEFECT_FEATURE_SCALE * feature for feature in defect_features),
        ]
    )


def _extract_document_features(texts: pa.Array) -> pa.Array:
    lines, offsets = _split_lines(texts)
    line_features = pa.ListArray.from_arrays(
        np.arange(len(lines) + 1) * _NUM_FEATURES, _extract_line_features(lines).ravel()
    )
    return pa.ListArray.from_arrays(offsets, line_features)
