"""Entry points that run each operator with production settings, given a session and a directory of Parquet tables.

The tables are ``documents`` (doc_id, text, source), ``labels`` (doc_id, toxic), ``embeddings`` (vec_id,
embedding) and ``pages`` (page_id, url), each stored at ``<sf_dir>/<name>.parquet``.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caretables.llm import (
    mixing,
    packing,
    search,
    secret_scan,
    sharding,
    toxicity,
    url_filter,
)
from caretables.llm.exact_dedup import find_exact_duplicates
from caretables.llm.frames import encode_utf8
from caretables.llm.minhash import MinHashSimilarity
from caretables.llm.near_dedup import find_near_duplicates
from caretables.llm.substring_dedup import remove_duplicate_passages
from caretables.session import apply_tuning_defaults

NEAR_DUPLICATE_SIMILARITY = MinHashSimilarity(shingle_words=3, percent=85)
SOURCE_MIX = mixing.MixConfig(
    mixing.weight_round_robin([1, 2, 3]), volume=1.0, max_epochs=3
)
SHARD_RING = sharding.HashRing(shards=24)
SITE_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``sf_dir``."""
    return apply_tuning_defaults(spark).read.parquet(f"{sf_dir}/{name}.parquet")


def held_out() -> Column:
    """Return whether ``doc_id`` falls in the 25% test split whose labels are held out."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False)
    )


def train_toxicity_model(docs_df: DataFrame, sf_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents, using the labels in ``sf_dir`` that are not held out."""
    return toxicity.fit_toxicity(
        docs_df, read_table(docs_df.sparkSession, sf_dir, "labels").filter(~held_out())
    )


def build_word_packing_config(
    tokenizer_dir: str | None = None,
) -> packing.PackingConfig:
    """Configure 4096-token sequences with the word-level tokenizer, whose directory defaults to ``$TOKENIZER_DIR``."""
    resolved_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return packing.PackingConfig(
        os.path.join(resolved_dir, "word_bpe_49k.json"), end_id=1, capacity=4096
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity probability, predicted label and supporting examples."""
    docs_df = read_table(spark, sf_dir, "documents")
    scored_df = toxicity.score_toxicity(docs_df, train_toxicity_model(docs_df, sf_dir))
    predicted = (F.col("score") >= toxicity.THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "evidence",
    )


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, sf_dir, "documents"))


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's match count per pattern, a digest of those matches, and all spans, including novel ones."""
    docs_df = read_table(spark, sf_dir, "documents")
    findings_df = secret_scan.find_secrets(
        docs_df, secret_scan.ScanConfig(secret_scan.find_frequent_identifiers(docs_df))
    )

    def filter_spans_by_kind(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return findings_df.select(
        "doc_id",
        *[
            F.size(filter_spans_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in secret_scan.PATTERNS
        ],
        F.sha2(format_spans(filter_spans_by_kind(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        format_spans(F.col("spans")).alias("spans"),
        F.array_max("spans.novelty").alias("max_novelty"),
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    config = build_word_packing_config()
    pieces_df = packing.tokenize_and_split(
        read_table(spark, sf_dir, "documents"), config
    )
    return packing.pack_pieces(pieces_df.drop("ids"), config)


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a connected component, linking pairs that share at least 85% of their 3-word shingles."""
    return find_near_duplicates(
        read_table(spark, sf_dir, "documents"), NEAR_DUPLICATE_SIMILARITY
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 24 shards balanced by row count. ``size`` includes an 8-byte length prefix."""
    sizes_df = read_table(spark, sf_dir, "documents").select(
        "doc_id",
        (F.length(encode_utf8()).cast("long") + 8).alias("size"),
        F.crc32(encode_utf8()).alias("text_crc32"),
    )
    return sharding.assign_shards(sizes_df, SHARD_RING).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def deduplicated_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove paragraphs and passages seen in an earlier document; return the remaining text and removed spans."""
    return remove_duplicate_passages(read_table(spark, sf_dir, "documents")).selectExpr(
        "doc_id",
        "size(spans) > 0 AS has_repeats",
        "bigint(size(spans)) AS n_removed",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS removed_chars",
        "array_join(transform(spans, span -> concat(span.start, ':', span.end)), ',') AS removed_spans",
        "text",
    )


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 neighbours of every 20th embedding by inner product, with components quantised to 1/64."""
    vectors_df = read_table(spark, sf_dir, "embeddings").select(
        "vec_id", search.quantise("embedding", 64).alias("vector")
    )
    return search.search_top_k(vectors_df.filter("vec_id % 20 = 0"), vectors_df, k=20)


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with source weights 1, 2 and 3 assigned round-robin."""
    plan_df = mixing.plan_mix(read_table(spark, sf_dir, "documents"), SOURCE_MIX)
    return plan_df.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each page's verdict from the longest matching site ``rule``, or else from an unwanted-host ``pattern``."""
    site_rules = [(verdict, rule, 1) for rule, verdict in SITE_RULES.items()]
    rules_df = url_filter.create_rule_table(
        spark, site_rules + url_filter.build_unwanted_host_rules(priority=0)
    )
    return url_filter.apply_url_rules(
        read_table(spark, sf_dir, "pages"), rules_df
    ).selectExpr(
        "page_id",
        "host",
        "path",
        "IF(priority = 1, rule, NULL) AS rule",
        "verdict",
        "IF(priority = 0, rule, NULL) AS pattern",
    )
