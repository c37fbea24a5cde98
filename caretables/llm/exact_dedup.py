"""Exact deduplication by content-defined chunking, using only Spark built-in functions.

Chunk boundaries depend on content, so a shared passage produces the same chunks regardless of its
position. Each distinct chunk is shuffled once per task to verify that its ID is unique. Each document
is then represented by its recipe, the ordered list of its chunk IDs, and two texts are equal if and
only if their recipes are. Hash collisions cannot affect the comparison.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from caretables.llm.frames import (
    WHITESPACE,
    apply_dedup_decisions,
    repeat_rows,
    build_row_key,
)
from caretables.operators.lookup import join_dimension
from caretables.sources.scratch import stage_df

# Maps each byte to one character, so the chunking regex treats text in any script the same way.
_SINGLE_BYTE_CHARSET = "ISO-8859-1"


@dataclass(frozen=True)
class ChunkingConfig:
    """Settings for content-defined chunking.

    A chunk ends after the first four-byte sequence past ``min_bytes`` whose values modulo 4 are 1, 0, 3, 2,
    or at ``max_bytes`` if there is none. ``fingerprint_bits`` only affects how many chunks collide and
    must be distinguished by their bytes.
    """

    min_bytes: int = 768
    max_bytes: int = 4096
    fingerprint_bits: int = 64

    def cut(self, content: Column) -> Column:
        """Split a binary value into an ordered array of chunks."""
        byte_classes = (
            "".join(f"\\x{byte:02x}" for byte in range(remainder, 256, 4))
            for remainder in (1, 0, 3, 2)
        )
        boundary = "".join(f"[{byte_class}]" for byte_class in byte_classes)
        pattern = f"(?s).{{{self.min_bytes},{self.max_bytes - 4}}}?{boundary}|.{{1,{self.max_bytes}}}"
        chunks = F.regexp_extract_all(
            F.decode(content, _SINGLE_BYTE_CHARSET), F.lit(pattern), 0
        )
        return F.transform(chunks, lambda chunk: F.encode(chunk, _SINGLE_BYTE_CHARSET))

    def fingerprint(self, chunk: Column | str) -> Column:
        """Return a short hash of the chunk. Collisions are possible."""
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - self.fingerprint_bits)


def find_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Group documents (``doc_id``, ``text``) whose texts are identical, ignoring ASCII whitespace.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, and the
    ``text_sha256`` of the text with whitespace removed. Each group keeps the document with the most
    code points, breaking ties by smallest ID, nulls last.

    Null text is treated as empty and grouped with blank texts. Duplicate rows count towards the group
    size and all get the same result. Other columns are ignored. Empty input produces empty output.
    """
    decisions = repeat_rows(_compute_dedup_decisions(docs, chunking), "rows")
    return decisions.select(
        "key.doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Keep one row per ``find_exact_duplicates`` group, preserving all columns."""
    return apply_dedup_decisions(docs, _compute_dedup_decisions(docs, chunking))


def build_chunk_store(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return each distinct ``chunk`` with its ID: a ``fingerprint`` and a ``variant`` index that resolves collisions."""
    chunks = (
        _split_into_chunks(docs, chunking).filter("chunk IS NOT NULL").select("chunk")
    )
    by_fingerprint = chunks.groupBy(chunking.fingerprint("chunk").alias("fingerprint"))
    variants = by_fingerprint.agg(F.array_sort(F.collect_set("chunk")).alias("chunks"))
    return variants.select(
        "fingerprint", F.posexplode("chunks").alias("variant", "chunk")
    )


def build_chunk_recipes(
    docs: DataFrame, chunk_store: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return each distinct row's ``recipe``: the ordered ``chunk_store`` IDs of its text with whitespace removed.

    Variant 0 is identified by its fingerprint alone, so chunks are only joined against the rare colliding
    variants. Those are staged first so that Spark can choose a broadcast or shuffle join by file size.
    """
    collision_variants, _ = stage_df(
        chunk_store.filter("variant > 0").select("chunk", "variant")
    )
    chunks = _split_into_chunks(docs, chunking).join(
        collision_variants, "chunk", "left"
    )
    chunk_id = F.struct(
        chunking.fingerprint("chunk").alias("fingerprint"),
        F.coalesce("variant", F.lit(0)).alias("variant"),
    )
    recipe_entry = F.when(
        F.col("chunk").isNotNull(), F.struct("place", chunk_id.alias("identifier"))
    )
    return chunks.groupBy("key", "code_points", "text_sha256").agg(
        F.array_sort(F.collect_set(recipe_entry))["identifier"].alias("recipe"),
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("rows"),
    )


def _split_into_chunks(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    """Return one row per ``chunk``, with its position in ``place``. Blank text yields one row with both null."""
    text = F.coalesce("text", F.lit(""))
    normalised = docs.select(
        build_row_key(docs).alias("key"),
        F.length(text).alias("code_points"),
        F.regexp_replace(text, f"[{WHITESPACE}]", "").cast("binary").alias("content"),
    )
    hashed = normalised.withColumn("text_sha256", F.sha2("content", 256))
    chunks = F.posexplode_outer(chunking.cut(F.col("content"))).alias("place", "chunk")
    return hashed.select("key", "code_points", "text_sha256", chunks)


def _compute_dedup_decisions(docs: DataFrame, chunking: ChunkingConfig) -> DataFrame:
    recipes, _ = stage_df(
        build_chunk_recipes(docs, build_chunk_store(docs, chunking), chunking)
    )
    keep_order = F.struct(-F.col("code_points"), F.isnull("key.doc_id"), "key")
    groups = recipes.groupBy("recipe").agg(
        F.min(keep_order)["key"].alias("keeper"), F.sum("rows").alias("group_size")
    )
    decision_columns = {
        "keep_id": F.col("keeper.doc_id"),
        "kept": F.col("key") == F.col("keeper"),
    }
    return join_dimension(recipes, groups, ["recipe"], "inner").withColumns(
        decision_columns
    )
