"""Mix data sources to target weights, using only Spark built-in functions.

Each source contributes as many full epochs as fit in its target. The remainder is filled by weighted
sampling without replacement (Efraimidis and Spirakis, 2006): each document draws an exponentially
distributed key, divided by its quality, and documents are selected in key order.

Both sources and documents are ordered with sliced windows, which scales to any number of sources and
handles skew when one source holds most of the corpus.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretables.llm.frames import (
    WHITESPACE,
    materialize_for_join,
    repeat_rows,
    build_row_key,
)
from caretables.operators.lookup import join_dimension
from caretables.operators.ordered import SlicedWindow, sum_before
from caretables.sources.scratch import stage_df

WeightFunction = Callable[[Column, Column], Column]


def weight_round_robin(weights: Sequence[float]) -> WeightFunction:
    """Return a weight function that cycles through ``weights`` in source order."""
    return lambda _, index: F.array(*map(F.lit, weights))[
        (index % len(weights)).cast("int")
    ]


def weight_by_name(weights: dict[str, float], default: float = 0.0) -> WeightFunction:
    """Return a weight function that looks up each source by name, falling back to ``default``."""
    weight_map = F.create_map(
        *[F.lit(item) for pair in weights.items() for item in pair]
    )
    return lambda source, _: F.coalesce(weight_map[source], F.lit(default))


@dataclass(frozen=True)
class MixConfig:
    """Settings for a data mix.

    ``weigh`` computes a source's weight from its name and its zero-based index in code point order,
    nulls last. A budget of ``volume`` times the corpus word count is split by those weights. Each source
    is capped at ``max_epochs`` times its size, and any shortfall is redistributed to the other sources.

    ``quality`` names a column of positive sampling weights; documents without one are sampled last. By
    default, quality is the lexical diversity of the text, so repetitive texts are sampled less often.
    """

    weigh: WeightFunction
    volume: float = 1.0
    max_epochs: int = 3
    quality: str | None = None
    seed: int = 0


def plan_mix(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Compute how many copies of each document (``doc_id``, ``text``, ``source``) the mix includes.

    Returns one row per input row: ``doc_id``, ``source``, its ``size`` in words, its source's
    ``source_size`` and ``target``, and its number of ``copies``. Documents are never split, so a source
    misses its target by at most half a document. Results are deterministic regardless of partitioning.

    A null source is treated as its own source. Null and blank texts have size 0 and are never selected.
    Duplicate rows are all counted and are sampled as a unit. Other columns are ignored. Empty input
    produces empty output.
    """
    plan = repeat_rows(_compute_copy_counts(docs, mix), "rows")
    return plan.select(
        "key.doc_id", "source", "size", "source_size", "target", "copies"
    )


def apply_mix(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Repeat or drop each row according to its ``plan_mix`` copy count, preserving all columns."""
    copy_overrides = materialize_for_join(
        _compute_copy_counts(docs, mix).filter("copies <> 1").select("key", "copies")
    )
    keyed_docs = docs.select(
        build_row_key(docs, "source").alias("key"), F.struct("*").alias("row")
    )
    with_copies = keyed_docs.join(copy_overrides, "key", "left").fillna({"copies": 1})
    return repeat_rows(with_copies, "copies").select("row.*")


def compute_source_targets(sources: DataFrame, mix: MixConfig) -> DataFrame:
    """Add a ``target`` word count to each (``source``, ``source_size``) row.

    Uses water-filling: each target is its weight times a shared level, up to its cap. With sources sorted
    by the level at which they saturate, assuming that a prefix of them is capped gives a lower bound on
    the level, which is exact for the correct prefix. The level is therefore the maximum of these estimates.
    """
    with_window_keys = sources.withColumns(
        {"corpus": F.lit(0), "unnamed": F.isnull("source")}
    )
    indexed = SlicedWindow(["corpus"], ["unnamed", "source"]).scan(
        with_window_keys, place=sum_before(F.lit(1))
    )
    weighted = indexed.withColumn(
        "weight", F.greatest(mix.weigh(F.col("source"), F.col("place")), F.lit(0.0))
    )
    capped = weighted.withColumn(
        "cap",
        F.when(F.col("weight") > 0, F.col("source_size") * mix.max_epochs).otherwise(0),
    )
    running_totals = SlicedWindow(["corpus"], ["full_at", "place"]).scan(
        capped.withColumn("full_at", F.try_divide("cap", "weight")),
        caps_before=sum_before("cap"),
        weight_before=sum_before("weight"),
    )
    staged, _ = stage_df(running_totals)
    word_budget, total_weight = staged.agg(
        F.sum("source_size") * mix.volume, F.sum("weight")
    ).first()
    estimate = F.try_divide(
        F.lit(word_budget or 0) - F.col("caps_before"),
        F.lit(total_weight or 0) - F.col("weight_before"),
    )
    level = staged.agg(F.max(estimate)).first()[0] or 0.0
    return staged.select(
        "source", "source_size", F.least("cap", F.col("weight") * level).alias("target")
    )


def _compute_copy_counts(docs: DataFrame, mix: MixConfig) -> DataFrame:
    doc_stats, _ = stage_df(_sizes(docs, mix))
    word_count = F.col("size") * F.col("rows")
    targets = compute_source_targets(
        doc_stats.groupBy("source").agg(F.sum(word_count).alias("source_size")), mix
    )

    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(mix.seed), "key"), 12) + 0.5
    ) / 2**52
    sampling_key = F.when(
        F.col("quality") > 0, -F.log(uniform) / F.col("quality")
    ).otherwise(float("inf"))
    running_totals = SlicedWindow(["source"], ["draw", "key"]).scan(
        doc_stats.withColumn("draw", sampling_key), before=sum_before(word_count)
    )

    epochs = F.floor(F.col("target") / F.col("source_size"))
    is_sampled = F.col("before") + word_count / 2 < F.col("target") - epochs * F.col(
        "source_size"
    )
    copies = F.when(F.col("size") > 0, epochs + is_sampled.cast("int")).otherwise(0)
    return join_dimension(running_totals, targets, ["source"], "inner").withColumn(
        "copies", copies.cast("int")
    )


def _sizes(docs: DataFrame, mix: MixConfig) -> DataFrame:
    """Return the word count (``size``), ``quality`` and occurrence count (``rows``) of each distinct row."""
    tokenized = docs.select(
        build_row_key(docs, "source").alias("key"),
        "source",
        F.regexp_extract_all(
            F.coalesce("text", F.lit("")), F.lit(f"[^{WHITESPACE}]+"), 0
        ).alias("words"),
        (F.col(mix.quality) if mix.quality else F.lit(None))
        .cast("double")
        .alias("given"),
    )
    lexical_diversity = F.pow(
        F.log(F.size(F.array_distinct("words")) + 2) / F.log(F.size("words") + 2), 2
    )
    quality = F.nanvl("given", F.lit(0.0)) if mix.quality else lexical_diversity
    scored = tokenized.select(
        "key",
        "source",
        F.size("words").cast("long").alias("size"),
        quality.alias("quality"),
    )
    return scored.groupBy("key", "source", "size").agg(
        F.max("quality").alias("quality"), F.count("*").alias("rows")
    )
