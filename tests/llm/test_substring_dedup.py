"""Tests for paragraph and passage deduplication."""

from collections import defaultdict
from random import Random

import pytest

from caretables.llm import passages, queries
from caretables.llm.frames import build_row_key, encode_utf8
from caretables.llm.passages import find_repeated_passages
from caretables.llm.substring_dedup import remove_duplicate_passages
from tests.comparing import sort_rows, to_dicts, run_sql, to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    shingles,
    split,
    random_words,
)


def word_ngrams(text: str, ngram_size: int) -> set[str]:
    words = split(text)
    return {
        " ".join(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    }


def has_near_duplicate(shingle_set: set, shingle_index: dict[tuple, list[set]]) -> bool:
    candidates = {
        id(other): other
        for shingle in shingle_set
        for other in shingle_index.get(shingle, [])
    }
    return any(
        5 * len(shingle_set & other) >= 4 * len(shingle_set | other)
        for other in candidates.values()
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_removes_near_duplicate_paragraphs_and_duplicate_passages_from_later_documents(
    spark,
):
    rng = Random(1)
    paragraph = random_words(rng, 100)
    passage = random_words(rng, 50)
    phrase = random_text(rng, 49)
    near_duplicate = " ".join(
        "changed" if i in (33, 66) else word for i, word in enumerate(paragraph)
    )
    wrapped = "\n".join(
        " ".join(passage[start : start + 10]) for start in range(0, 50, 10)
    )
    prefix = random_text(rng, 60_000)
    suffix = random_text(rng, 80)
    intra_doc_duplicate = random_text(rng, 60)
    rows = [
        (
            1,
            f"{' '.join(paragraph)}\n{random_text(rng, 70)} {' '.join(passage)} {random_text(rng, 9)}\n{phrase}",
        ),
        (2, f"héading 😀\n  {near_duplicate}\nfooter"),
        (3, f"{prefix} {wrapped} {suffix}"),
        (4, f"{phrase}\n{intra_doc_duplicate}\n{intra_doc_duplicate}"),
        (None, " ".join(paragraph)),
        *EDGE_CASE_ROWS,
    ]
    result = to_dicts(
        remove_duplicate_passages(make_documents_df(spark, [*rows, rows[0]]))
    )
    changed = {row["doc_id"]: row for row in result if row["spans"]}
    unchanged = sort_rows(
        (row["doc_id"], row["text"]) for row in result if not row["spans"]
    )

    assert unchanged == sort_rows([rows[0], rows[0], rows[3], *EDGE_CASE_ROWS])
    assert changed[None]["text"] == ""
    assert changed[2]["text"] == "héading 😀\n\nfooter"
    assert changed[2]["spans"] == [{"start": 10, "end": 12 + len(near_duplicate)}]
    assert changed[3]["text"] == f"{prefix}  {suffix}"


def test_passages_cover_exactly_the_duplicate_ngrams_including_periodic_text(spark):
    rng, ngram_size, texts = Random(2), 12, [["a"]]
    for _ in range(600):
        text = []
        for _ in range(rng.randint(0, 6)):
            source = rng.choice([*texts, text])
            copied = source[rng.randint(0, len(source)) :]
            periodic = rng.choices("ab", k=rng.randint(1, 5)) * 40
            text += rng.choice([copied, periodic, rng.choices("abcd", k=40)])[
                : rng.randint(1, 40)
            ]
        texts.append(text)

    expected, first_seen = set(), {}
    for doc_id, text in enumerate(texts):
        for start in range(len(text) - ngram_size + 1):
            if (
                first_seen.setdefault(tuple(text[start : start + ngram_size]), doc_id)
                < doc_id
            ):
                expected |= {
                    (doc_id, position) for position in range(start, start + ngram_size)
                }
    docs_df = make_documents_df(spark, enumerate(map(" ".join, texts)))
    passages_df = find_repeated_passages(
        docs_df.select(
            build_row_key(docs_df).alias("key"), encode_utf8().alias("text")
        ),
        ngram_size,
    )
    spans = to_sorted_tuples(passages_df, "key.doc_id", "start", "end")
    assert [
        (doc_id, position)
        for doc_id, start, end in spans
        for position in range(start, end)
    ] == sorted(expected)


def test_common_passage_enters_cross_batch_comparison_once_per_batch(
    spark, monkeypatch
):
    def spy_later_occurrences(segments_df, original=passages.later_occurrences):
        occurrence_counts.extend(
            count
            for (count,) in to_sorted_tuples(
                segments_df.groupBy("content").count(), "count"
            )
        )
        return original(segments_df)

    rng, occurrence_counts = Random(3), []
    passage = random_text(rng, 70)
    rows = [
        (doc_id, f"before{doc_id} {passage} after{doc_id}")
        for doc_id in [None, *range(300, 0, -1), 1]
    ]
    docs_df = make_documents_df(spark, rows).repartition(3)
    monkeypatch.setattr(passages, "later_occurrences", spy_later_occurrences)
    passages_df = find_repeated_passages(
        docs_df.select(
            build_row_key(docs_df).alias("key"), encode_utf8().alias("text")
        ),
        50,
    )

    expected = sort_rows((doc_id, 1, 71) for doc_id, _ in rows if doc_id != 1)
    assert to_sorted_tuples(passages_df, "key.doc_id", "start", "end") == expected
    assert max(occurrence_counts) <= 4


def test_empty_table(spark):
    assert (
        to_sorted_tuples(remove_duplicate_passages(make_documents_df(spark, []))) == []
    )


def test_query_removes_all_duplicates_and_preserves_unique_text(spark, tables):
    results = {
        row["doc_id"]: row
        for row in to_dicts(queries.deduplicated_texts(spark, tables))
    }
    originals = to_dicts(
        run_sql(tables, "SELECT doc_id, text FROM documents ORDER BY doc_id")
    )
    assert len(results) == len(originals) and any(
        row["has_repeats"] for row in results.values()
    )

    seen_ngrams = set()
    shingle_index = defaultdict(list)
    for original in originals:
        text, result = original["text"], results[original["doc_id"]]
        paragraphs = {
            line.strip(): shingles(line, 5)
            for line in text.split("\n")
            if len(split(line)) >= 50
        }
        near_duplicates = [
            line
            for line, shingle_set in paragraphs.items()
            if has_near_duplicate(shingle_set, shingle_index)
        ]
        assert not any(line in result["text"] for line in near_duplicates)
        assert not word_ngrams(result["text"], 50) & word_ngrams(text, 50) & seen_ngrams
        assert (
            result["text"] == text
            or near_duplicates
            or word_ngrams(text, 50) & seen_ngrams
        )
        assert len(text) - len(result["text"]) == result["removed_chars"]
        seen_ngrams |= word_ngrams(text, 50)
        for shingle_set in paragraphs.values():
            for shingle in shingle_set:
                shingle_index[shingle].append(shingle_set)
