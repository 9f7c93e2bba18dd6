"""Toxicity scoring with two language models, trained on toxic and ordinary text respectively.

Both are interpolated Kneser-Ney bigram models, and both back off to the same distribution:

    P_c(w | h) = (count_c(h w) - D) / count_c(h .) + backoff_c(h) * P_c(w)
    P_c(w)     = (contexts_c(s) - D) / contexts_c(.) * P_shared(w | s) + backoff_c * P_shared(w)

`contexts` is the continuation count: the number of distinct words that precede `w`. The shared
distribution is estimated from the continuation counts of both classes. The first term of each
equation applies only to discriminative n-grams, which are significantly more frequent in one class.
All other mass goes to the backoff weight, so a rare n-gram is equally likely under both models and
sampling noise does not outweigh the few informative words.

`s` is the word itself if it is discriminative. Other words are pooled by progressively shorter
stems until a pool is discriminative, which generalises to rare and unseen forms of an insult.

A text is scored by its per-word log-likelihood ratio between the two models.
"""

import itertools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    shiftright,
    sqrt,
    when,
)

from tallyglass.llm.arrays import (
    run_start_mask,
    find_in_sorted,
    to_list_array,
    offsets_to_segment_ids,
)
from tallyglass.llm.learning import (
    Sigmoid,
    get_binary_labels,
    sample_by_key,
    join_labels,
    sampling_key,
)
from tallyglass.llm.tables import skew_aware_join, store
from tallyglass.llm.tasks import Columns, apply_text_udf, with_struct_fields
from tallyglass.llm.words import PUNCTUATION, WHITE_SPACE, TokenizedTexts, shingle_sets
from tallyglass.operators.columns import union_all
from tallyglass.workspace import scratch_scope

_CLASSES = ("ordinary", "toxic")

# A word ID is 31 bits of its hash, so a bigram fits one positive long. ID 0 marks the text start.
_WORD_BITS = 31
_WORD_MASK = (1 << _WORD_BITS) - 1
_FAMILY_SHINGLE = 5

# Stems are word prefixes of these byte lengths, tried in this order.
_STEM_BYTES = (7, 6, 5, 4)
_STEM_MASKS = [(1 << 8 * size) - 1 for size in _STEM_BYTES]


@dataclass(frozen=True)
class Smoothing:
    """Smoothing and pruning parameters for estimating probabilities from counts.

    Attributes:
        discount: The absolute discount D subtracted from every count.
        min_ratio, min_deviations: An n-gram gets class-specific probabilities if its frequency
            ratio between the classes exceeds `min_ratio` by `min_deviations` standard deviations.
        min_share: N-grams below this share of their class's counts use backoff only, and words
            below this share of the shared counts are equally likely. Since shares sum to 1, each
            model table has at most 2 / `min_share` rows, regardless of corpus size.
    """

    discount: float = 0.75
    min_ratio: float = 4.0
    min_deviations: float = 3.0
    min_share: float = 1e-6


@dataclass(frozen=True)
class _Table:
    """Lookup table with sorted keys. The last row of `values` is the default for missing keys."""

    keys: np.ndarray
    values: np.ndarray

    def __getitem__(self, keys: np.ndarray) -> np.ndarray:
        return self.values[find_in_sorted(self.keys, keys)]

    @classmethod
    def of(cls, rows: pa.Table, default: float) -> "_Table":
        """Build a lookup table from a leading `key` column and the value columns after it."""
        keys, *columns = (column.to_numpy() for column in rows.sort_by("key").columns)
        return cls(
            keys, np.column_stack([np.append(column, default) for column in columns])
        )


@dataclass(frozen=True)
class LanguageModels:
    """Parameters of the two language models. Class-specific parameters have one column per class.

    `lifts` has one table for words and one per stem length. A lift is the ratio of the
    class-specific probability to the shared probability.
    """

    own_pairs: _Table
    pair_rests: _Table
    lifts: list[_Table]
    word_rest: np.ndarray
    shared_words: _Table

    def probabilities(self, bigrams: np.ndarray, stems: np.ndarray) -> np.ndarray:
        """Return P(second word | first word) for each bigram and class."""
        histories = bigrams >> _WORD_BITS
        words = bigrams & _WORD_MASK
        lifts = self.lifts[0][words]
        for mask, table in zip(_STEM_MASKS, self.lifts[1:], strict=True):
            matched_idx = np.flatnonzero(find_in_sorted(table.keys, stems & mask) >= 0)
            fallback_idx = matched_idx[~lifts[matched_idx].any(axis=1)]
            lifts[fallback_idx] = table[stems[fallback_idx] & mask]
        unigram_probs = (lifts + self.word_rest) * self.shared_words[words]
        return self.own_pairs[bigrams] + self.pair_rests[histories] * unigram_probs

    def measure(self, docs: DataFrame) -> DataFrame:
        """Add per-word `ordinary_log_likelihood` and `toxic_log_likelihood` (0 if no words)."""
        names = [f"{name}_log_likelihood" for name in _CLASSES]

        def compute_log_likelihoods(texts: pa.Array) -> Columns:
            bigrams, stems, offsets = extract_bigrams(texts)
            text_ids = offsets_to_segment_ids(offsets)
            lengths = np.maximum(np.diff(offsets), 1)
            log_probs = np.log(self.probabilities(bigrams, stems)).T
            means = (
                np.bincount(text_ids, values, len(texts)) / lengths
                for values in log_probs
            )
            return dict(zip(names, means, strict=True))

        return with_struct_fields(
            docs,
            apply_text_udf(
                compute_log_likelihoods, ", ".join(f"{name} double" for name in names)
            ),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """The language models and the sigmoid that calibrates their log-likelihood ratio."""

    models: LanguageModels
    sigmoid: Sigmoid

    def score(self, docs: DataFrame) -> DataFrame:
        """Add both log-likelihoods of each full text and `score`, the probability it is toxic.

        ASCII case and punctuation are ignored. A text with no words scores 0.
        """
        has_words = col("toxic_log_likelihood") != 0
        score = when(has_words, self.sigmoid(_log_likelihood_ratio())).otherwise(0.0)
        return self.models.measure(docs).withColumn("score", score)


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    smoothing: Smoothing = Smoothing(),
    calibration_rows: int = 5_000,
) -> ToxicityModel:
    """Train on the documents that `labels` marks as toxic (1) or not (0) in the column `label`.

    The final models use all labelled documents. A quarter of them, capped at `calibration_rows`,
    are also scored by models trained without them, to fit the calibration sigmoid. Null and
    conflicting labels are ignored. Unless both classes are present, all texts with words get the
    same score, which is 0.5 if there are no labels.
    """
    with scratch_scope(docs.sparkSession):
        labels = get_binary_labels(labels, label)
        held_out = store(
            sample_by_key(labels, min(labels.count() // 4, calibration_rows)),
            "reserved",
        )
        max_held_out_key = held_out.agg(F.max(sampling_key())).first()[0]
        counts = count_bigrams(
            docs, labels, is_reserved=sampling_key() <= max_held_out_key
        )
        models = estimate_models(counts, smoothing)
        calibration_models = estimate_models(
            _subtract_held_out_counts(counts), smoothing
        )
        scores_by_doc = calibration_models.measure(join_labels(docs, held_out)).groupBy(
            "doc_id", "label"
        )
        calibration_data = (
            scores_by_doc.agg(F.max(_log_likelihood_ratio()).alias("evidence"))
            .toArrow()
            .sort_by("doc_id")
        )
    sigmoid = Sigmoid.fit(
        calibration_data["evidence"].to_numpy(),
        calibration_data["label"].to_numpy(),
        penalty=1e-6,
    )
    return ToxicityModel(models, sigmoid)


def extract_bigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the packed bigram ending at each word, each word's longest stem, and text offsets."""
    words = TokenizedTexts(texts, lower=True, separators=WHITE_SPACE + PUNCTUATION)
    word_ids = np.maximum((words.hashes() >> (64 - _WORD_BITS)).view(np.int64), 1)
    histories = np.where(
        run_start_mask(offsets_to_segment_ids(words.bounds)), 0, np.roll(word_ids, 1)
    )
    stems = words.leading_bytes(_STEM_BYTES[0]).view(np.int64)
    return histories << _WORD_BITS | word_ids, stems, words.bounds


def count_bigrams(
    docs: DataFrame, labels: DataFrame, is_reserved: Column | bool = False
) -> DataFrame:
    """Materialise each bigram's document frequency per class as `pair, stem, ordinary, toxic`.

    `reserved_ordinary` and `reserved_toxic` hold the counts from IDs that match `is_reserved`.
    At least one bigram ending in each word carries its stem. The rest use 0 to cut shuffle size.

    Duplicates and near-duplicates, identified by their minimum shingle hash, share a total weight
    of 1. Otherwise a heavily duplicated text would make all its words look typical of its class.
    """

    def compute_minhashes(texts: pa.Array) -> Columns:
        minhashes = [
            hashes[:1].sum() for hashes in shingle_sets(texts, _FAMILY_SHINGLE)
        ]
        return {"family": np.array(minhashes, dtype=np.uint64).view(np.int64)}

    def extract_distinct_bigrams(texts: pa.Array) -> Columns:
        bigrams, stems, offsets = extract_bigrams(texts)
        _, unique_word_idx = np.unique(
            stems ^ (bigrams & _WORD_MASK) << 32, return_index=True
        )
        sparse_stems = np.zeros_like(stems)
        sparse_stems[unique_word_idx] = stems[unique_word_idx]
        unique_idx_by_text = [
            start + np.unique(bigrams[start:end], return_index=True)[1]
            for start, end in itertools.pairwise(offsets.tolist())
        ]
        return {
            "pair": to_list_array(
                [bigrams[idx] for idx in unique_idx_by_text], np.int64
            ),
            "stem": to_list_array(
                [sparse_stems[idx] for idx in unique_idx_by_text], np.int64
            ),
        }

    doc_clusters = with_struct_fields(
        join_labels(docs, labels), apply_text_udf(compute_minhashes, "family long")
    )
    doc_clusters = store(doc_clusters.drop("text"), "families")
    cluster_weights = doc_clusters.groupBy("family", "label").agg(
        (1 / count("*")).alias("weight")
    )
    weighted = skew_aware_join(
        doc_clusters, store(cluster_weights, "shares"), ["family", "label"]
    )
    weights_by_doc = weighted.groupBy("doc_id", "label").agg(
        F.min("weight").alias("weight")
    )
    weights = store(weights_by_doc, "weights")

    distinct_bigrams = apply_text_udf(
        extract_distinct_bigrams, "pair array<long>, stem array<long>"
    )
    doc_bigrams = with_struct_fields(join_labels(docs, weights), distinct_bigrams)
    count_cols = {
        "ordinary": expr("weight * (1 - label)"),
        "toxic": expr("weight * label"),
    }
    for name in _CLASSES:
        count_cols[f"reserved_{name}"] = when(
            lit(is_reserved), count_cols[name]
        ).otherwise(0.0)
    occurrences = doc_bigrams.withColumns(count_cols).select(
        inline(arrays_zip("pair", "stem")), *count_cols
    )
    sums = (F.sum(name).alias(name) for name in count_cols)
    return store(
        occurrences.groupBy("pair").agg(F.max("stem").alias("stem"), *sums), "pairs"
    )


def estimate_models(counts: DataFrame, smoothing: Smoothing) -> LanguageModels:
    """Estimate both language models from the output of `count_bigrams`."""
    word = col("pair").bitwiseAND(_WORD_MASK).alias("key")
    continuation_counts = (
        F.sum(least(name, lit(1.0))).alias(name) for name in _CLASSES
    )
    contexts = store(
        counts.groupBy(word).agg(F.max("stem").alias("stem"), *continuation_counts),
        "contexts",
    )
    shared_words, shared_prob = _estimate_shared_unigrams(contexts, smoothing)
    return LanguageModels(
        *_estimate_class_bigrams(counts, smoothing),
        *_estimate_class_lifts(contexts.withColumn("shared", shared_prob), smoothing),
        shared_words,
    )


def _subtract_held_out_counts(counts: DataFrame) -> DataFrame:
    train_counts = {name: col(name) - col(f"reserved_{name}") for name in _CLASSES}
    return counts.withColumns(train_counts).filter("ordinary + toxic > 0")


def _estimate_class_bigrams(
    counts: DataFrame, smoothing: Smoothing
) -> tuple[_Table, _Table]:
    """Return class-specific bigram probabilities and the backoff weights for each history."""
    counts = counts.withColumn("history", shiftright("pair", _WORD_BITS))
    is_discriminative = _is_discriminative(_totals(counts), smoothing)
    discounted = store(
        _apply_discount(counts.filter(is_discriminative), smoothing), "telling"
    )
    histories = store(discounted.select("history").distinct(), "histories")
    sums = (F.sum(name).alias(f"all_{name}") for name in _CLASSES)
    totals = (
        skew_aware_join(counts, histories, ["history"]).groupBy("history").agg(*sums)
    )
    prob_exprs = (f"{name} / greatest(all_{name}, 1) AS {name}" for name in _CLASSES)
    bigram_probs = store(
        discounted.join(totals, "history").selectExpr("history", "pair", *prob_exprs),
        "own-pairs",
    )
    backoff_weights = (1 - F.sum(name) for name in _CLASSES)
    return (
        _Table.of(bigram_probs.selectExpr("pair AS key", *_CLASSES).toArrow(), 0.0),
        _Table.of(
            bigram_probs.groupBy(col("history").alias("key"))
            .agg(*backoff_weights)
            .toArrow(),
            1.0,
        ),
    )


def _estimate_class_lifts(
    contexts: DataFrame, smoothing: Smoothing
) -> tuple[list[_Table], np.ndarray]:
    """Return the lift tables for words and each stem length, and the backoff weight per class.

    A stem's significance is tested over all words that share it. Its pool contains only the words
    that have no lift yet, and gets a lift if it favours the same class.
    """
    totals = _totals(contexts)
    full_counts = {f"whole_{name}": col(name) for name in _CLASSES}
    is_discriminative = _is_discriminative(totals, smoothing, witness="whole_")
    sums = [F.sum(name).alias(name) for name in full_counts]
    for name in (*_CLASSES, "shared"):
        sums.append(
            F.sum(when(is_discriminative, 0.0).otherwise(col(name))).alias(name)
        )
    levels = [contexts.withColumns(full_counts | {"level": lit(0)})]
    for mask in _STEM_MASKS:
        stem_counts = (
            levels[-1].groupBy(col("stem").bitwiseAND(mask).alias("stem")).agg(*sums)
        )
        levels.append(
            stem_counts.withColumns({"key": col("stem"), "level": lit(len(levels))})
        )
    lifts = {name: col(name) / totals[name] / col("shared") for name in _CLASSES}
    lift_table = (
        _apply_discount(union_all(levels).filter(is_discriminative), smoothing)
        .withColumns(lifts)
        .toArrow()
    )
    by_level = (
        lift_table.filter(pc.field("level") == level) for level in range(len(levels))
    )
    return (
        [_Table.of(rows.select(["key", *_CLASSES]), 0.0) for rows in by_level],
        1
        - np.array(
            [
                lift_table[name].to_numpy() @ lift_table["shared"].to_numpy()
                for name in _CLASSES
            ]
        ),
    )


def _estimate_shared_unigrams(
    contexts: DataFrame, smoothing: Smoothing
) -> tuple[_Table, Column]:
    """Return the shared unigram distribution as a lookup table and an expression over `contexts`.

    The mass left after the frequent words is split evenly among rare words and one unknown token.
    """
    pooled_count = col("ordinary") + col("toxic")
    vocab_size, total = contexts.agg(
        count("*"), greatest(F.sum(pooled_count), lit(1.0))
    ).first()
    is_frequent = pooled_count >= max(smoothing.min_share * total, 2)
    prob = (pooled_count - smoothing.discount) / total
    table = _Table.of(contexts.filter(is_frequent).select("key", prob).toArrow(), 0.0)
    rare_prob = float(1 - table.values.sum()) / (
        max(vocab_size - len(table.keys), 1) + 1
    )
    table.values[-1] = rare_prob
    return table, when(is_frequent, prob).otherwise(rare_prob)


def _totals(counts: DataFrame) -> dict[str, float]:
    sums = (greatest(F.sum(name), lit(1.0)).alias(name) for name in _CLASSES)
    return counts.agg(*sums).first().asDict()


def _apply_discount(counts: DataFrame, smoothing: Smoothing) -> DataFrame:
    discounted = {
        name: greatest(col(name) - smoothing.discount, lit(0.0)) for name in _CLASSES
    }
    return counts.withColumns(discounted)


def _is_discriminative(
    totals: dict[str, float], smoothing: Smoothing, witness: str = ""
) -> Column:
    """Check whether an n-gram is significantly more frequent in one class.

    `witness` is the prefix of the count columns used for the significance test.
    """

    def exceeds_min_ratio(
        prefix: str, name: str, other: str, deviations: float
    ) -> Column:
        pooled_count = col(prefix + name) + col(prefix + other)
        scaled_total = smoothing.min_ratio * totals[name]
        expected_share = scaled_total / (scaled_total + totals[other])
        margin = deviations * sqrt(pooled_count * expected_share * (1 - expected_share))
        return col(prefix + name) > pooled_count * expected_share + margin

    def is_overrepresented(name: str, other: str) -> Column:
        is_frequent = col(name) >= max(smoothing.min_share * totals[name], 3)
        is_significant = exceeds_min_ratio(
            witness, name, other, smoothing.min_deviations
        )
        return is_frequent & is_significant & exceeds_min_ratio("", name, other, 0.0)

    return is_overrepresented(*_CLASSES) | is_overrepresented(*_CLASSES[::-1])


def _log_likelihood_ratio() -> Column:
    return col("toxic_log_likelihood") - col("ordinary_log_likelihood")
