"""Small, fully synthetic corpora for the tests."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

from tests.sessions import table

_SYLLABLES = "ba ce di fo gu ha ji ko lu me ni po qua ré sü ta vo wi".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "\t\x0b\x0c\r",
    "one",
    "Two Words",
    "ÄÖÜ äöü\u00a0İ 😀",
    "a\0b",
]


def random_words(rng: random.Random, count: int) -> list[str]:
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def prose(rng: random.Random, count: int) -> str:
    return " ".join(random_words(rng, count))


def junk(rng: random.Random, count: int) -> str:
    """Generate low-quality text by applying one randomly chosen corruption to every word."""
    corruptions = ["{}###".format, "{} |".format, lambda word: f"{word.upper()}!!"]
    return " ".join(map(rng.choice(corruptions), random_words(rng, count)))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Replace up to `num_edits` words in the text with random words."""
    words = text.split(" ")
    for replacement in random_words(rng, num_edits):
        words[rng.randrange(len(words))] = replacement
    return " ".join(words)


def documents_table(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame of `(doc_id, text)` rows with at most two partitions."""
    return table(spark, "doc_id long, text string", rows).coalesce(2)


def labels_table(spark: SparkSession, label_col: str, rows) -> DataFrame:
    return table(spark, f"doc_id long, {label_col} int", rows)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}
