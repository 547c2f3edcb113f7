"""The insults in these tests are made-up words."""

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from spintally.llm.queries import toxicity_scores
from spintally.llm.toxicity.model import TrainingConfig
from spintally.llm.toxicity.network import ForwardPass, init_weights
from spintally.llm.toxicity.pooling import fit_pooling, pooling_features
from spintally.llm.toxicity.scoring import drop_toxic, score_toxicity, train_toxicity
from tests.llm.support import DOCS_SCHEMA, generate_text, read_sample_rows
from tests.support import assert_rows, make_dataframe, rows_of, sample_dir

LABELS = "doc_id bigint, toxic int"
QUICK = TrainingConfig(steps=60)
INSULTS = ["zixpet", "zixpeth", "quexit", "wizzeck"]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


def train_test_model(spark, label_fn=lambda doc_id: int(doc_id % 3 == 0)):
    texts = [
        f"{generate_text(doc_id, 30, 200)} {INSULTS[doc_id % 4] * (doc_id % 3 == 0)} {generate_text(-doc_id, 30, 200)}"
        for doc_id in range(300)
    ]
    edge_case_labels = [(None, 1), (1, None), (300, 1), (301, 1), (302, 0), (999, 1)]
    labels = [
        (doc_id, label_fn(doc_id)) for doc_id in range(300)
    ] * 2 + edge_case_labels
    return train_toxicity(
        make_dataframe(spark, enumerate([*texts, None, "?!", "…"]), DOCS_SCHEMA),
        make_dataframe(spark, labels, LABELS),
        QUICK,
    )


@pytest.fixture(scope="module")
def model(spark):
    return train_test_model(spark)


def test_holdout_set_meets_recall_and_false_positive_targets(spark):
    labels = {doc_id: toxic for doc_id, _, toxic in read_sample_rows("labels", "sf0.1")}
    scored_rows = rows_of(toxicity_scores(spark, sample_dir("sf0.1")))
    for doc_id, held_out, score, predicted, *_ in scored_rows:
        assert (
            held_out == is_held_out(doc_id)
            and 0 <= score <= 1
            and predicted == (score >= 0.5)
        )

    ground_truth, predicted = np.array(
        [(labels[row[0]], row[3]) for row in scored_rows if row[1] and row[0] in labels]
    ).T
    assert (
        predicted[ground_truth == 1].mean() >= 0.9
        and predicted[ground_truth == 0].mean() <= 0.02
    )


def test_detects_insults_in_long_texts_and_unseen_spellings(spark, model):
    clean_text = generate_text("long", 60_000, 200)
    texts = [
        clean_text,
        f"Quexit, {clean_text}",
        f"{clean_text} WIZZECK!",
        f"{generate_text(1, 31, 200)} zixpets {generate_text(2, 50, 200)}",
    ]
    scores = (
        score_toxicity(make_dataframe(spark, enumerate(texts), DOCS_SCHEMA), model)
        .orderBy("doc_id")
        .collect()
    )

    assert [row.predicted for row in scores] == [0, 1, 1, 1]
    assert (scores[0].n_windows, scores[1].peak_word, scores[2].peak_word) == (
        2500,
        0,
        60_001 - 32,
    )


def test_preserves_edge_case_rows_and_all_columns(spark, model):
    clean_rows = [
        (None, None),
        (1, ""),
        (1, ""),
        (2, " ?! "),
        (3, generate_text(3, 40, 200)),
    ]
    docs_df = make_dataframe(
        spark, [*clean_rows, (3, "you quexit")], DOCS_SCHEMA
    ).withColumns(dict.fromkeys(["score", "toxicity"], lit(7)))
    assert_rows(drop_toxic(docs_df, model), [(*row, 7, 7) for row in clean_rows])
    assert_rows(
        score_toxicity(docs_df.filter("doc_id = 1"), model), [(1, 0.0, 0, 0, 0)] * 2
    )


def test_holdout_labels_do_not_leak_into_training(spark, model):
    flipped_label_model = train_test_model(
        spark, lambda doc_id: int((doc_id % 3 == 0) != is_held_out(doc_id))
    )
    assert all(
        np.array_equal(weights, flipped_label_model.weights[name])
        for name, weights in model.weights.items()
    )


def test_drops_nothing_when_trained_without_toxic_examples(spark):
    docs_df = make_dataframe(spark, [(1, "you quexit")], DOCS_SCHEMA)
    assert drop_toxic(docs_df, train_test_model(spark, lambda doc_id: 0)).count() == 1


def test_pooling_learns_whether_single_high_scoring_window_is_toxic():
    clean = [-4.0] * 16
    single_spike = [3.0, *[-4.0] * 15]
    sustained = [3.0, -4.0] * 8
    toxic_tail = [*[-4.0] * 9000, *sustained]
    features = pooling_features(
        np.concatenate([clean, single_spike, sustained, toxic_tail]),
        np.array([16, 0, 16, 16, 9016]),
    )
    for labels in ([0, 0, 1], [0, 1, 1]):
        pooling_weights = fit_pooling(
            np.tile(features[:3], (100, 1)), np.tile(labels, 100), odds=0.5
        )
        assert (features @ pooling_weights > 0).tolist() == [*labels, 1]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=values.shape)
        for name, values in init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 4, 3))
    word_mask = np.arange(5)[:, None] < [5, 3, 1, 5]
    logit_grads = rng.normal(size=4)
    weight_grads, input_grads = ForwardPass(
        weights, inputs, word_mask, learning=True
    ).gradients(logit_grads)

    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline_logits = ForwardPass(weights, inputs, word_mask).logits
            values[index] += 1e-7
            numerical_grad = (
                (ForwardPass(weights, inputs, word_mask).logits - baseline_logits)
                @ logit_grads
                / 1e-7
            )
            assert gradient[index] == pytest.approx(numerical_grad, abs=1e-4)
