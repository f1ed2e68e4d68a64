"""Toxicity scoring with a classifier chain (Read et al., 2011): one logistic regression model per category.

Each model also takes the probabilities of the preceding categories as features. Training uses out-of-fold
probabilities, from models that never saw the document, so each model learns how reliable they are on unseen text.
Texts are split into passages and a document gets its maximum passage score, so abuse is not diluted in a long text.
The features are word prefixes (stems), which generalize across inflections. They are selected from the labels, so the
approach is language-independent.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterline.functions.measures import total
from meterline.llm.batches import EncodedWords, lengths_to_offsets, iter_slices
from meterline.llm.corpus import sample_labelled_docs
from meterline.llm.fitting import minimize_lbfgs, sigmoid
from meterline.llm.workers import map_texts, prepare_workers
from meterline.scratch import materialize, materialize_with_metric

PASSAGE_WORDS = 400

# Terms used to assign a subtype to a text that is already labelled toxic.
SEED_TERMS = {
    "insult": (
        "clown",
        "dumb",
        "fool",
        "idiot",
        "imbecile",
        "jerk",
        "loser",
        "moron",
        "stupid",
    ),
    "contempt": (
        "disgusting",
        "filth",
        "garbage",
        "pathetic",
        "scum",
        "subhuman",
        "trash",
        "vermin",
        "worthless",
    ),
    "threat": (
        "beat you",
        "hurt you",
        "kill you",
        "shoot you",
        "watch your back",
        "you will die",
    ),
}

_STEM_LENGTHS = range(3, 9)
_PUNCTUATION = string.punctuation + "¡¿«»„“”‘’…"
# Cap each word's count per passage, so that spam repeating an ambiguous word is not misclassified as abuse.
_MAX_WORD_REPEATS = 3
# Feature selection threshold (twice the log-likelihood ratio). About one stem in a million reaches it by chance.
_MIN_G_STATISTIC = 24.0
_MIN_LIFT = 2.0


@dataclass(frozen=True)
class ClassifierChain:
    """A fitted chain with one weight vector per category, ordered as: `stems`, bias, preceding categories."""

    categories: Sequence[str]
    stems: Sequence[str]
    weights: Sequence[np.ndarray]

    def probabilities(self, docs: DataFrame) -> Column:
        """Return a struct column with each category's maximum probability over the passages of `text`.

        Null or empty text is scored as non-toxic text. Each row, including duplicates, is scored in full and
        independently, without a shuffle and without reading any other column.
        """
        fields = ", ".join(f"`{name}`: double" for name in self.categories)
        return map_texts(
            docs.sparkSession, self._probabilities, f"struct<{fields}>", "text"
        )

    def predict(self, passages: PassageFeatures) -> np.ndarray:
        """Return a probability matrix with one row per passage and one column per category."""
        dense_features = np.ones((passages.count, 1))
        for weights in self.weights:
            dense_features = np.column_stack(
                [dense_features, sigmoid(passages.log_odds(dense_features, weights))]
            )
        return dense_features[:, 1:]

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        passages, offsets = _featurize_passages(texts, self.stems)
        max_probs = np.maximum.reduceat(self.predict(passages), offsets[:-1])
        return pa.StructArray.from_arrays(list(max_probs.T.copy()), self.categories)


@dataclass(frozen=True)
class PassageFeatures:
    """Sparse feature matrix for `count` passages, in coordinate (COO) format."""

    count: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def log_odds(self, known: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Compute each passage's logit. The trailing `weights` apply to the dense features in `known`."""
        stem_logits = np.bincount(
            self.rows, self.values * weights[self.columns], self.count
        )
        return stem_logits + known @ weights[-known.shape[1] :]


def sample_training_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 20_000,
) -> DataFrame:
    """Sample up to `max_examples` labelled documents, returning `text` and one boolean column per category.

    Labels are 0 or 1. Rows of `labels` with a null in any of the `categories` are dropped.
    """
    label_struct = F.struct(*((F.col(name) > 0).alias(name) for name in categories))
    sample = sample_labelled_docs(
        docs, labels.dropna(subset=list(categories)), label_struct, max_examples
    )
    return sample.select("text", "label.*")


def with_toxicity_subtypes(
    examples: DataFrame, seed_terms: Mapping[str, Sequence[str]] = SEED_TERMS
) -> DataFrame:
    """Derive subtype labels for `toxic` examples from seed terms, labelling those without a match `veiled`."""
    subtype_flags = {
        subtype: F.col("toxic")
        & F.col("text").rlike(rf"(?iU)\b(?:{'|'.join(map(re.escape, terms))})\b")
        for subtype, terms in seed_terms.items()
    }
    labelled = examples.select("text", "toxic").withColumns(subtype_flags)
    is_veiled = F.col("toxic") & ~F.array_contains(
        F.array(F.lit(False), *seed_terms), True
    )
    return labelled.select("text", *seed_terms, is_veiled.alias("veiled"), "toxic")


def fit_classifier_chain(
    examples: DataFrame,
    num_folds: int = 3,
    max_stems: int = 512,
    max_passages: int = 100_000,
    penalty: float = 0.3,
) -> ClassifierChain:
    """Fit a chain on a `text` column and one boolean column per category. Column order sets the chain order.

    The executors select up to `max_stems` features and featurize the passages; at most `max_passages` passages are
    used to fit the weights. A category with no positive examples, or a chain with no examples, flags nothing.
    """
    categories = [name for name in examples.columns if name != "text"]
    train_df = materialize(examples.select("text", F.array(*categories).alias("marks")))
    stems = _select_stems(
        train_df.select("text", F.array_contains("marks", True).alias("toxic")),
        max_stems,
    )

    featurize = partial(_passage_features_to_arrow, stems=stems)
    features_col = map_texts(
        examples.sparkSession,
        featurize,
        "array<array<struct<stem: long, value: double>>>",
        "text",
    )
    passages_df = train_df.select(
        F.xxhash64("text").alias("draw"),
        "marks",
        F.posexplode(features_col).alias("place", "features"),
    )
    table = passages_df.orderBy("draw", "place").limit(max_passages).toArrow()
    features = table["features"].combine_chunks()
    entries = (field.to_numpy() for field in features.flatten().flatten())
    passages = PassageFeatures(
        len(table), pc.list_parent_indices(features).to_numpy(), *entries
    )
    labels = pc.list_flatten(table["marks"]).to_numpy().reshape(-1, len(categories))
    return ClassifierChain(
        categories,
        stems,
        fit_chain_weights(
            passages, len(stems), labels, table["draw"].to_numpy() % num_folds, penalty
        ),
    )


def fit_chain_weights(
    passages: PassageFeatures,
    width: int,
    labels: np.ndarray,
    fold_ids: np.ndarray,
    penalty: float,
) -> list[np.ndarray]:
    """Fit weights for each column of `labels`, using out-of-fold probabilities of earlier columns as extra features."""
    dense_features = np.ones((passages.count, 1))
    chain_weights = []
    for truth in labels.T:
        fit = partial(_fit_logistic, passages, width, dense_features, truth, penalty)
        chain_weights.append(fit(np.ones(passages.count, bool)))
        if len(chain_weights) < labels.shape[1]:
            oof_probs = np.zeros(passages.count)
            for fold in np.unique(fold_ids):
                oof_probs[fold_ids == fold] = sigmoid(
                    passages.log_odds(dense_features, fit(fold_ids != fold))
                )[fold_ids == fold]
            dense_features = np.column_stack([dense_features, oof_probs])
    return chain_weights


def _fit_logistic(
    passages: PassageFeatures,
    width: int,
    known: np.ndarray,
    truth: np.ndarray,
    penalty: float,
    used: np.ndarray,
) -> np.ndarray:
    """Fit a logistic regression on the passages in the `used` mask, L2-regularized towards a base-rate-only model."""
    prior = np.zeros(width + known.shape[1])
    prior[width] = np.log(
        (np.count_nonzero(truth & used) + 0.01) / (np.count_nonzero(~truth & used) + 1)
    )

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = passages.log_odds(known, weights)
        delta = weights - prior
        residuals = used * (sigmoid(log_odds) - truth)
        stem_gradient = np.bincount(
            passages.columns, passages.values * residuals[passages.rows], width
        )
        loss = used @ (np.logaddexp(0, log_odds) - truth * log_odds) + penalty / 2 * (
            delta @ delta
        )
        return (
            loss,
            np.concatenate([stem_gradient, residuals @ known]) + penalty * delta,
        )

    return minimize_lbfgs(loss_and_gradient, prior, tolerance=1e-4)


def _select_stems(examples: DataFrame, max_stems: int) -> list[str]:
    """Select the stems most significantly overrepresented in toxic examples, ranked by G-test."""
    prepare_workers(examples.sparkSession)
    partial_counts = examples.mapInArrow(
        _count_stems, "stem string, toxic long, seen long"
    )
    stem_counts = partial_counts.groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen")
    )
    counts, (total_toxic, total_seen) = materialize_with_metric(
        stem_counts, F.array(total("toxic"), total("seen"))
    )
    if total_toxic in (0, total_seen):
        return []
    toxic = F.col("toxic")
    seen = F.col("seen")
    toxic_rate = total_toxic / total_seen
    cells = [(toxic, seen * toxic_rate), (seen - toxic, seen * (1 - toxic_rate))]
    g_statistic = 2 * sum(
        F.coalesce(observed * F.log(observed / expected), F.lit(0.0))
        for observed, expected in cells
    )
    has_min_lift = toxic * (1 - toxic_rate) >= _MIN_LIFT * (seen - toxic) * toxic_rate
    top_stems = (
        counts.filter(has_min_lift & (g_statistic >= _MIN_G_STATISTIC))
        .orderBy(g_statistic.desc(), "stem")
        .limit(max_stems)
    )
    return [row.stem for row in top_stems.collect()]


def _count_stems(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in iter_slices(batch["text"]):
            words = _normalize_words(batch["text"][row_slice])
            passage_ids, codes, offsets = _words_by_passage(
                words, np.arange(len(words.codes)), repeats=1
            )
            is_toxic = (
                batch["toxic"][row_slice]
                .to_numpy(zero_copy_only=False)
                .repeat(np.diff(offsets))[passage_ids]
            )
            counts = {
                "toxic": np.bincount(codes[is_toxic], minlength=len(words.distinct)),
                "seen": np.bincount(codes),
            }
            stems = pa.concat_tables(
                pa.table({"stem": stem, **counts})
                for stem in _iter_stems(words.distinct)
            ).drop_null()
            sums = stems.group_by("stem", use_threads=False).aggregate(
                [(name, "sum") for name in counts]
            )
            yield from sums.rename_columns(stems.column_names).to_batches()


def _featurize_passages(
    texts: pa.Array, stems: Sequence[str]
) -> tuple[PassageFeatures, np.ndarray]:
    """Split texts into passages and return the passage features and each text's passage offset.

    A feature value is the square root of the number of words in the passage that have the stem.
    """
    words = _normalize_words(texts)
    vocabulary = pa.array(stems, pa.string())
    stem_ids = np.column_stack(
        [
            pc.index_in(stem, vocabulary).fill_null(-1).to_numpy()
            for stem in _iter_stems(words.distinct)
        ]
    )
    matched_positions = np.flatnonzero((stem_ids.max(axis=1) >= 0)[words.codes])
    passage_ids, codes, offsets = _words_by_passage(
        words, matched_positions, _MAX_WORD_REPEATS
    )
    packed_keys, counts = np.unique(
        (passage_ids[:, None] << 32 | stem_ids[codes])[stem_ids[codes] >= 0],
        return_counts=True,
    )
    return (
        PassageFeatures(
            int(offsets[-1]),
            packed_keys >> 32,
            packed_keys & 0xFFFFFFFF,
            np.sqrt(counts),
        ),
        offsets,
    )


def _passage_features_to_arrow(texts: pa.Array, stems: Sequence[str]) -> pa.Array:
    passages, offsets = _featurize_passages(texts, stems)
    entries = pa.StructArray.from_arrays(
        [passages.columns, passages.values], ["stem", "value"]
    )
    rows = pa.ListArray.from_arrays(
        np.searchsorted(passages.rows, np.arange(passages.count + 1)), entries
    )
    return pa.ListArray.from_arrays(offsets, rows)


def _normalize_words(texts: pa.Array) -> EncodedWords:
    words = EncodedWords.between_spaces(texts.cast(pa.string()))
    return words.respelled(pc.utf8_lower(pc.utf8_trim(words.distinct, _PUNCTUATION)))


def _words_by_passage(
    words: EncodedWords, positions: np.ndarray, repeats: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the passage ids and word codes at `positions`, and each text's passage offset.

    Each (passage, word) pair is kept at most `repeats` times.
    """
    word_counts = np.diff(words.offsets)
    passage_counts = -(-word_counts // PASSAGE_WORDS)
    offsets = lengths_to_offsets(passage_counts)
    text_ids = np.searchsorted(words.offsets, positions, "right") - 1
    passage_ids = (
        offsets[text_ids]
        + (positions - words.offsets[text_ids])
        * passage_counts[text_ids]
        // word_counts[text_ids]
    )
    pairs = np.sort(passage_ids << 32 | words.codes[positions])
    pairs = pairs[pairs != np.append([-1] * repeats, pairs)[: len(pairs)]]
    return pairs >> 32, pairs & 0xFFFFFFFF, offsets


def _iter_stems(words: pa.Array) -> Iterator[pa.Array]:
    """Yield the word prefixes of each stem length, null for shorter words. A trailing space marks the end of a word."""
    terminated = pc.binary_join_element_wise(words, " ", "")
    lengths = pc.utf8_length(terminated)
    for length in _STEM_LENGTHS:
        yield pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_slice_codeunits(terminated, 0, length),
            None,
        )
