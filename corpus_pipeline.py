"""Pipeline that filters, deduplicates, mixes and packs raw documents into training sequences.

Each stage takes a Spark session, the previous stage's output and the source table directory. All stages
except the last preserve their input columns, regardless of column names. Every stage returns an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession

from caretables.llm import exact_dedup, mixing, near_dedup, packing, queries, toxicity
from caretables.sources.scratch import stage_df


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that score as toxic. Null and empty texts score lowest."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(docs, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring whitespace. Null and blank texts form one duplicate group."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles). Texts without words are kept."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share. Texts without words are dropped."""
    return mixing.apply_mix(docs, queries.SOURCE_MIX)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all rows, including repeated documents, into sequences of 4096 tokens."""
    config = queries.build_word_packing_config()
    return packing.pack_pieces(
        packing.tokenize_and_split(docs, config).drop("ids"), config
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result to shared storage for the next stage."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs, _ = stage_df(stage(spark, docs, sf_dir))
    return docs
