"""Check the block-max index against a full scan and toxicity scores on held-out labels. The toxic words are made up."""

from random import Random

import numpy as np
import pytest

from caretables.llm import queries
from caretables.llm.batches import counts_to_offsets
from caretables.llm.block_max import BlockMaxIndex, SparseRows
from caretables.llm.toxicity import (
    THRESHOLD,
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from caretables.sources.local import create_local_df
from tests.comparing import to_dicts, to_sorted_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, random_text

TOXIC_WORDS = ("grawlix", "zorkwad", "qwölp")
LABEL_SCHEMA = "doc_id long, toxic int"


@pytest.mark.parametrize("k", [1, 5, 2000])
def test_index_matches_full_scan_including_ties(k):
    rng = np.random.default_rng(1)
    dense = rng.integers(1, 9, (900, 30)) * (rng.random((900, 30)) < 0.1) / 8
    sparse = SparseRows(
        counts_to_offsets((dense > 0).sum(axis=1)),
        np.nonzero(dense)[1],
        dense[dense > 0],
    )
    index = BlockMaxIndex(sparse, 30, block_size=4)
    for query_id in range(100):
        dot_products = dense @ dense[query_id]
        expected_ids = np.argsort(-dot_products, kind="stable")[
            : min(k, np.count_nonzero(dot_products))
        ]
        actual_ids, similarities = index.nearest(*sparse.row(query_id), k)
        assert (actual_ids.tolist(), similarities.tolist()) == (
            expected_ids.tolist(),
            dot_products[expected_ids].tolist(),
        )


def test_model_fit_on_capped_sample_detects_single_toxic_word_and_keeps_edge_case_rows(
    spark,
):
    rng = Random(1)
    train_rows = [
        (
            doc_id,
            f"{random_text(rng, 40)} {rng.choice(TOXIC_WORDS) * (doc_id % 5 == 0)}",
        )
        for doc_id in range(400)
    ]
    long_text = random_text(rng, 150_000)
    test_rows = [
        (1000, f"{long_text} “QWÖLP!”"),
        (1001, long_text),
        (1002, "you zorkwads"),
        (1003, train_rows[0][1]),
    ]
    test_rows.append((1004, "you zorkwad, zorkwad, zorkwad"))
    docs_df = make_documents_df(spark, [*train_rows, *test_rows, *EDGE_CASE_ROWS])
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in train_rows] + [
        (1001, None),
        (None, 1),
        (7777, 1),
        (9001, 0),
    ]
    model = fit_toxicity(
        docs_df,
        create_local_df(spark, labels, LABEL_SCHEMA),
        TrainingConfig(max_examples=300, neighbours=7),
    )
    scored = {row["doc_id"]: row for row in to_dicts(score_toxicity(docs_df, model))}

    toxic_ids = {*range(0, 400, 5), 1000, 1002, 1003, 1004}
    assert len(model.example_ids) == 300
    assert {
        doc_id for doc_id, row in scored.items() if row["score"] >= THRESHOLD
    } == toxic_ids
    assert (
        scored[1003]["score"] == scored[0]["score"]
        and 0 < scored[9001]["score"] == scored[9002]["score"] < 0.05
    )
    assert scored[1004]["score"] > scored[1002]["score"]
    assert [
        train_rows[example["doc_id"]][1].endswith("qwölp")
        for example in scored[1000]["evidence"]
    ] == [True] * 7

    filtered_df = drop_toxic(docs_df, model)
    assert (
        filtered_df.columns == docs_df.columns
        and filtered_df.count() == docs_df.count() - len(toxic_ids)
    )


def test_drops_no_rows_without_toxic_training_examples(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_ROWS)
    model = fit_toxicity(docs_df, create_local_df(spark, [(9004, 0)], LABEL_SCHEMA))
    assert drop_toxic(docs_df, model).count() == len(EDGE_CASE_ROWS)


def test_query_is_accurate_and_calibrated_on_held_out_labels(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    labelled_df = queries.toxicity_scores(spark, input_dir).join(
        queries.read_table(spark, input_dir, "labels"), "doc_id"
    )
    scores, predicted, labels = np.array(
        to_sorted_tuples(labelled_df.filter("held_out"), "score", "predicted", "toxic")
    ).T
    assert labels[predicted == 1].mean() > 0.9 and predicted[labels == 1].mean() > 0.85
    assert np.mean((scores - labels) ** 2) < labels.var() / 4
