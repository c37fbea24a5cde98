"""End-to-end tests for the corpus pipeline stages. The toxic word is made up."""

from collections import Counter
from random import Random

import corpus_pipeline
from caretables.sources.local import create_local_df
from caretables.sources.scratch import stage_df
from tests.comparing import to_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_random_words,
    random_text,
)


def write_labels(spark, output_dir, labels: list[tuple]) -> None:
    create_local_df(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )


def test_each_stage_drops_expected_rows_and_preserves_columns(spark, tmp_path):
    rng = Random(1)
    rows = [
        (n, random_text(rng, 120) + " grawlix" * (n % 5 == 4), "abc"[n % 3])
        for n in range(150)
    ]
    rows += [
        (200, rows[0][1].replace(" ", "  "), "a"),
        (201, replace_random_words(rng, rows[1][1], 1), "b"),
        *EDGE_CASE_ROWS,
    ]
    write_labels(spark, tmp_path, [(n, int(n % 5 == 4)) for n in range(100)])

    docs_df, id_counts = make_documents_df(spark, rows), {
        "start": Counter(row[0] for row in rows)
    }
    columns = docs_df.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df, _ = stage_df(stage(spark, docs_df, str(tmp_path)))
        id_counts[name] = Counter(
            doc_id for (doc_id,) in to_sorted_tuples(docs_df, "doc_id")
        )

    assert id_counts["start"] - id_counts["toxicity"] == Counter(range(4, 150, 5))
    assert id_counts["toxicity"] - id_counts["exact_dedup"] == Counter(
        [0, 9001, 9002, 9004]
    )
    assert id_counts["exact_dedup"] - id_counts["near_dedup"] == Counter([201])
    copy_counts = [
        {
            id_counts["mixing"][n]
            for n in range(source, 150, 3)
            if n in id_counts["near_dedup"]
        }
        for source in range(3)
    ]
    assert (copy_counts[0], copy_counts[2], id_counts["mixing"][9004]) == (
        {0, 1},
        {1, 2},
        3,
    )
    assert id_counts["packing"] == id_counts["mixing"]


def test_empty_tables_pass_through_every_stage(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    write_labels(spark, tmp_path, [])
    assert (
        to_sorted_tuples(corpus_pipeline.run(spark, str(tmp_path)), "sequence_id") == []
    )
