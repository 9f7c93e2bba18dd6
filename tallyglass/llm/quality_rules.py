"""Interpretable quality rules: fixed base rules followed by a learned decision list.

The list is learned by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994;
Cohen, 1995). Each rule is grown one condition at a time on two thirds of the rows and pruned on the
other third. The rows it covers are then removed before the next rule is learned. The result is a
single `CASE` expression over a text's statistics.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from tallyglass.llm.arrays import (
    GOLDEN,
    first_occurrences,
    duplicate_mask,
    offsets_to_segment_ids,
)
from tallyglass.llm.learning import (
    get_binary_labels,
    sample_by_key,
    join_labels,
    sampling_key,
)
from tallyglass.llm.tables import store
from tallyglass.llm.tasks import Columns, apply_text_udf, with_struct_fields
from tallyglass.llm.words import (
    PUNCTUATION,
    WHITE_SPACE,
    TokenizedTexts,
    ascii_char_mask,
    ngrams,
)

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8

# Reject texts that are too short or too repetitive.
BASE_RULE = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Measures that a learned rule can threshold, as SQL over the `add_text_statistics` columns.
MEASURES = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_word_lines, 1)",
    "distinct_word_share": "n_distinct_words / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "punctuation_share": "n_punctuation / greatest(word_chars, 1)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_word_lines, 1)",
    "word_count": "double(n_words)",
}

_COUNTED_BYTES = {
    "n_symbols": SYMBOLS,
    "n_capitals": string.ascii_uppercase,
    "n_digits": string.digits,
    "n_punctuation": PUNCTUATION,
}
_STATISTICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_word_lines long, n_distinct_words long, n_capitals long, n_digits long, n_punctuation long"
)

MeasureTable = dict[str, np.ndarray]


@dataclass(frozen=True)
class Condition:
    """A threshold comparison (`>` or `<=`) on one of `MEASURES`."""

    measure: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.measure} {self._comparison}"

    def sql(self) -> str:
        return f"{MEASURES[self.measure]} {self._comparison}D"

    def holds(self, table: MeasureTable) -> np.ndarray:
        return (table[self.measure] > self.threshold) == self.above

    @property
    def _comparison(self) -> str:
        return f"{'>' if self.above else '<='} {self.threshold!r}"


Rule = tuple[Condition, ...]


@dataclass(frozen=True)
class DecisionList:
    """Ordered rules, each of which rejects the texts that meet all of its conditions."""

    rules: tuple[Rule, ...] = ()

    def sql(self) -> str:
        """Build a `CASE` expression naming the first rule to reject a text (null if none does)."""
        branches = [f"WHEN {BASE_RULE} THEN 'base'"]
        for rule in self.rules:
            predicate = " AND ".join(condition.sql() for condition in rule)
            branches.append(f"WHEN {predicate} THEN '{' and '.join(map(str, rule))}'")
        return f"CASE {' '.join(branches)} END"

    def judge(self, docs: DataFrame) -> DataFrame:
        """Add the `add_text_statistics` columns, `base_failed`, `rejected_by` and `kept`."""
        rule_columns = {"base_failed": expr(BASE_RULE), "rejected_by": expr(self.sql())}
        evaluated = add_text_statistics(docs).withColumns(rule_columns)
        return evaluated.withColumn("kept", col("rejected_by").isNull())


def add_text_statistics(docs: DataFrame) -> DataFrame:
    """Add counts computed over each full text, splitting words on ASCII whitespace.

    * `n_words`, `n_distinct_words`, and `word_chars`, the number of code points in words.
    * `n_symbols`, `n_capitals`, `n_digits` and `n_punctuation`: ASCII characters in each class.
    * `n_word_lines`, the non-blank lines, and `n_dup_lines`, those that duplicate an earlier one.
    * `n_repeat_words`: words covered by an 8-gram that occurs more than once in the text.

    Comparisons are case-sensitive. All counts are 0 for a null or empty text, so it fails the
    base rule.
    """
    return with_struct_fields(
        docs, apply_text_udf(_compute_statistics, _STATISTICS_SCHEMA)
    )


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    sample_rows: int = 100_000,
) -> DecisionList:
    """Learn rules to reject the documents that are labelled 0 but pass the base rule.

    The rules are fitted to the statistics of a random sample of at most `sample_rows` labelled
    documents. Rows are deduplicated, and null or conflicting labels are ignored. The list is empty
    if there are no bad examples.
    """
    sampled_labels = store(
        sample_by_key(get_binary_labels(labels, label), sample_rows), "sampled-labels"
    )
    passing_docs = add_text_statistics(join_labels(docs, sampled_labels)).filter(
        f"NOT ({BASE_RULE})"
    )
    measures = (expr(expression).alias(name) for name, expression in MEASURES.items())
    sample = (
        passing_docs.select(sampling_key().alias("lot"), "label", *measures)
        .distinct()
        .toArrow()
    )
    sample = sample.sort_by([(name, "ascending") for name in sample.column_names])
    table = {name: sample[name].to_numpy() for name in MEASURES}
    return fit_decision_list(table, sample["label"].to_numpy() == 0)


def fit_decision_list(table: MeasureTable, is_bad: np.ndarray) -> DecisionList:
    """Fit rules that cover the rows flagged by `is_bad`. The rows must be in random order."""
    rules = []
    while is_bad.any():
        # Stratified split: hold out every third row of each class for pruning.
        held_out = np.where(is_bad, np.cumsum(is_bad), np.cumsum(~is_bad)) % 3 == 2
        unpruned_rule = _grow_rule(_rows(table, ~held_out), is_bad[~held_out])
        rule = _prune_rule(unpruned_rule, _rows(table, held_out), is_bad[held_out])
        if not rule:
            break
        rules.append(rule)
        uncovered = ~_coverage_mask(rule, table)
        table = _rows(table, uncovered)
        is_bad = is_bad[uncovered]
    return DecisionList(tuple(rules))


def _grow_rule(table: MeasureTable, is_bad: np.ndarray) -> Rule:
    """Add the condition with the highest information gain until only bad rows are covered."""
    rule = []
    while is_bad.any() and not is_bad.all():
        candidates = [
            split
            for name in table
            for split in _find_best_splits(name, table[name], is_bad)
        ]
        gain, condition = max(candidates, key=lambda split: split[0], default=(0, None))
        if gain <= 0:
            break
        rule.append(condition)
        covered = condition.holds(table)
        table, is_bad = _rows(table, covered), is_bad[covered]
    return tuple(rule)


def _find_best_splits(
    measure: str, values: np.ndarray, is_bad: np.ndarray
) -> list[tuple[float, Condition]]:
    """Return the best `<=` and `>` conditions for a measure, each with its information gain."""
    order = np.argsort(values)
    values = values[order]
    split_indices = np.flatnonzero(values[1:] > values[:-1])
    if not len(split_indices):
        return []
    bad_below = np.cumsum(is_bad[order])[split_indices]
    total_below = split_indices + 1
    sides = {
        False: (bad_below, total_below),
        True: (is_bad.sum() - bad_below, len(is_bad) - total_below),
    }
    splits = []
    for above, (n_bad, n_covered) in sides.items():
        gains = n_bad * np.log2(np.maximum(n_bad, 1) / n_covered / is_bad.mean())
        best_index = split_indices[gains.argmax()]
        threshold = _round_between(
            float(values[best_index]), float(values[best_index + 1])
        )
        splits.append((float(gains.max()), Condition(measure, above, threshold)))
    return splits


def _round_between(low: float, high: float) -> float:
    """Return the number with the fewest significant digits in the middle half of the interval."""
    midpoint = (low + high) / 2
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 18))
    return next(
        (x for x in rounded if x < high and abs(x - midpoint) <= (high - low) / 4), low
    )


def _prune_rule(rule: Rule, table: MeasureTable, is_bad: np.ndarray) -> Rule:
    """Return the shortest rule prefix that reduces errors most, or an empty rule if none does."""

    def error_reduction(length: int) -> int:
        covered = (
            _coverage_mask(rule[:length], table) if length else np.zeros_like(is_bad)
        )
        return int(2 * is_bad[covered].sum() - covered.sum())

    return rule[: max(range(len(rule) + 1), key=error_reduction)]


def _coverage_mask(rule: Sequence[Condition], table: MeasureTable) -> np.ndarray:
    return np.logical_and.reduce([condition.holds(table) for condition in rule])


def _rows(table: MeasureTable, mask: np.ndarray) -> MeasureTable:
    return {name: values[mask] for name, values in table.items()}


def _compute_statistics(texts: pa.Array) -> Columns:
    words = TokenizedTexts(texts)
    text_ids = offsets_to_segment_ids(words.bounds)
    # Salt each hash with the text index so that words only match within the same text.
    hashes = words.hashes() + text_ids.view(np.uint64) * GOLDEN

    def count_bytes_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), words.byte_bounds))

    def count_words_per_text(mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids[mask], minlength=len(texts))

    ngram_hashes, starts = ngrams(hashes, words.bounds, REPEAT_WINDOW)
    in_repeat = np.zeros(len(hashes), dtype=bool)
    in_repeat[starts[duplicate_mask(ngram_hashes), None] + np.arange(REPEAT_WINDOW)] = (
        True
    )
    is_first_occurrence = first_occurrences(pa.array(hashes)) == np.arange(len(hashes))

    is_continuation_byte = np.frombuffer(words.data, np.uint8) & 0xC0 == 0x80
    n_excluded = count_bytes_per_text(
        is_continuation_byte | ascii_char_mask(words.data, WHITE_SPACE)
    )
    contents = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    text_lines = [
        [line for line in content.split(b"\n") if line.strip()] for content in contents
    ]
    masks = {
        name: ascii_char_mask(words.data, chars)
        for name, chars in _COUNTED_BYTES.items()
    }
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": np.diff(words.byte_bounds) - n_excluded,
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in text_lines],
        "n_repeat_words": count_words_per_text(in_repeat),
        "n_word_lines": [len(lines) for lines in text_lines],
        "n_distinct_words": count_words_per_text(is_first_occurrence),
        **{name: count_bytes_per_text(mask) for name, mask in masks.items()},
    }
