"""A quality classifier: a support vector machine on naive Bayes features.

Each n-gram in a text is a binary feature, scaled by its log-count ratio between high-quality and
low-quality texts (Wang and Manning, 2012). A linear model with hinge loss is fitted to these
features by dual coordinate descent (Hsieh et al., 2008).

There are two feature families: word n-grams, and word-shape n-grams, which generalize to languages
and topics that have no labels. Each family is hashed into its own index range and L2-normalized
separately, so that the many word features of a long text do not dominate the few shape features.
"""

import itertools
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tallyglass.llm.arrays import (
    run_start_mask,
    distinct,
    mix64,
    offsets_to_segment_ids,
)
from tallyglass.llm.learning import (
    Sigmoid,
    get_binary_labels,
    sample_by_key,
    join_labels,
    sampling_key,
)
from tallyglass.llm.tables import store
from tallyglass.llm.tasks import (
    Columns,
    count_by_index,
    apply_text_udf,
    with_struct_fields,
)
from tallyglass.llm.words import TokenizedTexts, ngrams
from tallyglass.workspace import scratch_scope

_FAMILY_BITS = 20
_FEATURE_BITS = _FAMILY_BITS + 1
_NUM_FEATURES = 1 << _FEATURE_BITS
_WORD_NGRAM_SIZES = (1, 2)
_SHAPE_NGRAM_SIZES = (1, 2)

# Word shapes map uppercase letters to "A", digits to "0" and all other letters to "a".
_CHAR_CLASSES = {
    "A": string.ascii_uppercase,
    "0": string.digits,
    "a": string.ascii_lowercase,
}
_BYTE_CLASSES = bytes.maketrans(
    "".join(_CHAR_CLASSES.values()).encode() + bytes(range(128, 256)),
    "".join(symbol * len(chars) for symbol, chars in _CHAR_CLASSES.items()).encode()
    + b"a" * 128,
)

_NUM_FOLDS = 3
_MAX_EPOCHS = 50
_TOLERANCE = 0.05

Example = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class QualityModel:
    """A trained model: per-feature log-count ratios and weights, bias and calibration sigmoid."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    sigmoid: Sigmoid

    def score(self, docs: DataFrame) -> DataFrame:
        """Add each full text's `margin` and `score`, the probability that it is high quality.

        Only the text is used. Null texts and texts without words are scored by the bias alone.
        """
        with_margin = with_struct_fields(
            docs, apply_text_udf(self._margins, "margin double")
        )
        return with_margin.withColumn("score", self.sigmoid(col("margin")))

    def keep(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to the rows that score at least `min_score`, leaving their columns unchanged."""
        return docs.filter(
            self.sigmoid(apply_text_udf(self._margins, "margin double").margin)
            >= min_score
        )

    def _margins(self, texts: pa.Array) -> Columns:
        text_ids, features = _extract_features(texts)
        terms = (
            _l2_normalize(text_ids, features, self.ratios[features])
            * self.weights[features]
        )
        return {"margin": np.bincount(text_ids, terms, len(texts)) + self.bias}


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    cost: float = 1.0,
    sample_rows: int = 10_000,
    sample_cells: int = 10_000_000,
) -> QualityModel:
    """Train on the documents that `labels` marks as good (1) or bad (0) in the column `label`.

    Log-count ratios are computed over all labelled documents. The SVM is fitted on a random sample
    of at most `sample_rows` full texts with at most `sample_cells` active features in total.
    Null and conflicting labels are ignored. Unless both classes occur, all texts get the same
    score, which is 0.5 if there are no labels. Duplicate rows all contribute to the counts, but
    are sampled only once.
    """
    with scratch_scope(docs.sparkSession):
        labels = get_binary_labels(labels, label)
        counts = count_by_index(
            join_labels(docs, labels), _extract_class_features, 2 * _NUM_FEATURES
        ).reshape(2, -1)
        sample = join_labels(
            docs, store(sample_by_key(labels, sample_rows), "sampled-labels")
        )
        feature_lists, targets = _collect_sample(sample, sample_cells)

    class_shares = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    examples = []
    for features, target in zip(feature_lists, targets, strict=True):
        # Use leave-one-out counts, otherwise a text's rare n-grams would leak its label.
        loo_counts = counts[:, features] - (np.arange(2) == target)[:, None]
        examples.append(
            (
                features,
                _l2_normalize(0, features, _log_count_ratios(loo_counts, class_shares)),
            )
        )

    weights, bias = fit_linear_svm(examples, targets, _NUM_FEATURES, cost)
    sigmoid = Sigmoid.fit(
        _out_of_fold_margins(examples, targets, cost), targets, penalty=0.1
    )
    return QualityModel(_log_count_ratios(counts, class_shares), weights, bias, sigmoid)


def fit_linear_svm(
    examples: list[Example], targets: np.ndarray, size: int, cost: float
) -> tuple[np.ndarray, float]:
    """Fit a linear SVM by dual coordinate descent and return its weights and bias.

    Each example is a sparse vector of dimension `size`, given as distinct feature indices and
    their values. Targets are 0 or 1.
    """
    signs = (2.0 * targets - 1).tolist()
    hessian_diag = [float(values @ values) + 1 for _, values in examples]
    duals = [0.0] * len(examples)
    weights = np.zeros(size, dtype=np.float32)
    bias = 0.0
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_gradient = 0.0
        for row in rng.permutation(len(examples)).tolist():
            features, values = examples[row]
            gradient = signs[row] * (float(weights[features] @ values) + bias) - 1
            dual = min(max(duals[row] - gradient / hessian_diag[row], 0.0), cost)
            if dual != duals[row]:
                step = (dual - duals[row]) * signs[row]
                weights[features] += step * values
                bias += step
                duals[row] = dual
                max_gradient = max(max_gradient, abs(gradient))
        if max_gradient < _TOLERANCE:
            break
    return weights, bias


def _out_of_fold_margins(
    examples: list[Example], targets: np.ndarray, cost: float
) -> np.ndarray:
    margins = np.zeros(len(examples))
    folds = np.arange(len(examples)) % _NUM_FOLDS
    for fold in range(_NUM_FOLDS):
        is_train = folds != fold
        train_examples = list(itertools.compress(examples, is_train))
        weights, bias = fit_linear_svm(
            train_examples, targets[is_train], _NUM_FEATURES, cost
        )
        held_out = examples[fold::_NUM_FOLDS]
        margins[~is_train] = [
            weights[features] @ values + bias for features, values in held_out
        ]
    return margins


def _collect_sample(
    sample: DataFrame, max_features: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Collect features and labels in sampling key order, up to `max_features` features in total."""

    def extract_feature_lists(texts: pa.Array) -> Columns:
        text_ids, features = _extract_features(texts)
        offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1)).astype(np.int32)
        return {"cells": pa.ListArray.from_arrays(offsets, features.astype(np.int32))}

    features = apply_text_udf(extract_feature_lists, "cells array<int>").cells.alias(
        "cells"
    )
    features_df = store(
        sample.select(sampling_key().alias("lot"), "label", features).distinct(),
        "sample",
    )
    size = F.sum(F.size("cells") + 1).alias("size")
    sizes = features_df.groupBy("lot").agg(size).toArrow().sort_by("lot")
    selected_keys = sizes["lot"].to_numpy()[
        np.cumsum(sizes["size"].to_numpy()) <= max_features
    ]
    if not len(selected_keys):
        return [], np.empty(0, dtype=np.int32)
    table = features_df.filter(col("lot") <= int(selected_keys[-1])).toArrow()
    feature_lists = [row.values.to_numpy() for row in table["cells"]]
    order = np.argsort(table["lot"].to_numpy())
    return [feature_lists[row] for row in order], table["label"].to_numpy()[order]


def _extract_class_features(batch: pa.RecordBatch) -> np.ndarray:
    """Return the feature indices of a labelled batch, offset by `_NUM_FEATURES` for label 1."""
    text_ids, features = _extract_features(batch["text"])
    return batch["label"].to_numpy()[text_ids] * _NUM_FEATURES + features


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each text's n-grams and return the distinct (text index, feature index) pairs."""
    words = TokenizedTexts(texts)
    hashes = words.hashes()
    text_bits = offsets_to_segment_ids(words.bounds) << _FEATURE_BITS
    families = (hashes, _WORD_NGRAM_SIZES), (
        _word_shapes(words, hashes),
        _SHAPE_NGRAM_SIZES,
    )
    pairs = []
    for family, (tokens, ngram_sizes) in enumerate(families):
        for ngram_size in ngram_sizes:
            ngram_hashes, starts = ngrams(tokens, words.bounds, ngram_size)
            features = (ngram_hashes >> (64 - _FAMILY_BITS)).view(
                np.int64
            ) | family << _FAMILY_BITS
            pairs.append(text_bits[starts] | features)
    unique_pairs = distinct(np.concatenate(pairs))
    return unique_pairs >> _FEATURE_BITS, unique_pairs & (_NUM_FEATURES - 1)


def _word_shapes(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's first and last byte class, length bucket and consecutive-repeat flag."""
    classes = np.frombuffer(words.data.translate(_BYTE_CLASSES), np.uint8)
    first = classes[words.starts].astype(np.int64)
    last = classes[words.ends - 1].astype(np.int64)
    length_bucket = np.minimum((words.ends - words.starts) // 4, 5)
    is_run_start = run_start_mask(hashes) | run_start_mask(
        offsets_to_segment_ids(words.bounds)
    )
    return mix64(
        (first << 24 | last << 16 | length_bucket << 8 | is_run_start).view(np.uint64)
    )


def _log_count_ratios(counts: np.ndarray, class_shares: np.ndarray) -> np.ndarray:
    """Compute log-count ratios, smoothed in proportion to class size so unseen n-grams get 0."""
    log_bad, log_good = np.log(counts / class_shares + 2)
    return (log_good - log_bad).astype(np.float32)


def _l2_normalize(
    text_ids: np.ndarray | int, features: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Scale the values to an L2 norm of at most 1 per text and feature family."""
    group_ids = 2 * text_ids + (features >> _FAMILY_BITS)
    return (
        values / np.sqrt(np.bincount(group_ids, values**2) + 1)[group_ids]
    ).astype(np.float32)
