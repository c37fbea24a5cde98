"""Suggest a condition's code from its free text.

Texts are split into character n-grams, which are robust to typos, abbreviations and reordered
words. Each n-gram votes for the codes it co-occurred with in training. The model is a table of vote
weights and is applied with a join, so it scales to any number of codes.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretables.functions.documents import extract_json_text
from caretables.functions.text import is_non_empty
from caretables.operators.lookup import join_dimension
from caretables.sources.scratch import checkpoint_df

_NGRAM_LENGTHS = (4, 7)

# An n-gram votes only for codes with at least this fraction of its occurrences, which limits it to 50 codes.
_MIN_PRECISION = 0.02


@dataclass(frozen=True)
class CodingModel:
    """The ``weight`` of each ``gram`` for each ``code``, with the most common code as the fallback for unmatched texts."""

    votes: DataFrame
    fallback: str | None

    @classmethod
    def fit(cls, texts: DataFrame) -> "CodingModel":
        """Train on the coded rows from ``get_condition_texts``.

        Each weight is precision (the fraction of the n-gram's texts that have the code) times recall (the fraction
        of the code's texts that have the n-gram). Recall keeps frequent codes from dominating through common words.
        """
        coded = texts.filter("known_code IS NOT NULL")
        examples = checkpoint_df(
            coded.groupBy(
                _normalise_text().alias("wording"), F.col("known_code").alias("code")
            ).count()
        )
        code_counts = examples.groupBy("code").agg(F.sum("count").alias("with_code"))
        pair_counts = (
            examples.withColumn("gram", _explode_ngrams())
            .groupBy("gram", "code")
            .agg(F.sum("count").alias("with_both"))
        )
        ngram_counts = pair_counts.groupBy("gram").agg(
            F.sum("with_both").alias("with_gram")
        )
        precision = F.col("with_both") / F.col("with_gram")
        recall = F.col("with_both") / F.col("with_code")
        predictive_pairs = join_dimension(pair_counts, ngram_counts, ["gram"]).filter(
            precision >= _MIN_PRECISION
        )
        votes = join_dimension(predictive_pairs, code_counts, ["code"]).select(
            "gram", "code", (precision * recall).alias("weight")
        )
        return cls(votes, code_counts.agg(_select_best_code("with_code")).first()[0])

    def suggest(self, texts: DataFrame) -> DataFrame:
        """Add ``suggested_code`` to rows with a ``condition_text``. Each distinct normalised text is scored once."""
        normalised_texts = texts.withColumn("wording", _normalise_text())
        ngrams = (
            normalised_texts.select("wording")
            .distinct()
            .withColumn("gram", _explode_ngrams())
        )
        # Integer sums are order-independent, which keeps tie-breaking deterministic.
        score = F.sum(F.ceil(F.col("weight") * 1e6)).alias("score")
        scores = ngrams.join(self.votes, "gram").groupBy("wording", "code").agg(score)
        best_codes = scores.groupBy("wording").agg(
            _select_best_code("score").alias("code")
        )
        suggestion = F.coalesce("code", F.lit(self.fallback)).alias("suggested_code")
        return join_dimension(normalised_texts, best_codes, ["wording"]).select(
            *texts.columns, suggestion
        )


def get_condition_texts(silver_conditions: DataFrame) -> DataFrame:
    """Return the conditions that have free text, along with their code if present.

    ``held_out`` marks the 3/16 of rows that are excluded from training to measure accuracy.
    The split is based on the content hash, so it stays stable as new conditions arrive.
    """
    return silver_conditions.select(
        F.col("fhir_id").alias("condition_id"),
        extract_json_text("raw_json", "code.text").alias("condition_text"),
        F.col("code_value").alias("known_code"),
        (F.col("row_hash") < "3").alias("held_out"),
    ).filter(is_non_empty("condition_text"))


def compute_accuracy(predictions: DataFrame) -> float | None:
    """Return the fraction of coded conditions whose suggested code is correct, or None if none is coded."""
    return predictions.agg(
        F.avg((F.col("suggested_code") == F.col("known_code")).cast("double"))
    ).first()[0]


def _normalise_text() -> Column:
    """Case-fold the text and keep only letters and digits, with a single space around each word."""
    casefolded = F.concat(F.lit(" "), F.lower(F.upper("condition_text")), F.lit(" "))
    return F.regexp_replace(casefolded, r"[^\p{L}\p{N}]+", " ")


def _explode_ngrams() -> Column:
    """Explode the distinct character n-grams plus the full text, so that even a one-letter text yields a row."""
    ngrams = [
        F.regexp_extract_all("wording", F.lit(f"(?=(.{{{length}}}))"))
        for length in _NGRAM_LENGTHS
    ]
    return F.explode(F.array_distinct(F.concat(F.array("wording"), *ngrams)))


def _select_best_code(score_col: str) -> Column:
    return F.min_by("code", F.struct(-F.col(score_col), "code"))
