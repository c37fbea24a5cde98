"""Builders for small test corpora, with texts generated from random syllables."""

import re
import string
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from caretables.sources.local import create_local_df

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "key",
    "row",
    "rows",
    "size",
    "kept",
    "score",
    "copies",
    "spans",
    "node",
    "lane",
    "point",
    "odd.name",
)

# Null, empty and blank texts, a null id, a duplicate row, and one id with two different texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n"),
    (None, "a text without an id"),
    (9004, "the very same row twice"),
    (9004, "the very same row twice"),
    (9005, "one of two texts"),
    (9005, "the other of two texts"),
]

_SYLLABLES = (
    "ba",
    "de",
    "fi",
    "go",
    "hu",
    "ké",
    "lo",
    "mü",
    "na",
    "pe",
    "ri",
    "so",
    "tu",
    "漢",
)
_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_words(rng: Random, num_words: int) -> list[str]:
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 5))) for _ in range(num_words)
    ]


def random_text(rng: Random, num_words: int) -> str:
    return " ".join(random_words(rng, num_words))


def replace_random_words(rng: Random, text: str, num_edits: int) -> str:
    """Return the text with ``num_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1) + "x"
    return " ".join(words)


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split((text or "").translate(_ASCII_LOWER))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[F.lit("extra").alias(name) for name in CLASHING_COLUMNS])


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, source])`` tuples, with extra columns to expose name collisions."""
    padded_rows = [(*row, None)[:3] for row in rows]
    return with_clashing_columns(
        create_local_df(spark, padded_rows, "doc_id long, text string, source string")
    ).coalesce(3)
