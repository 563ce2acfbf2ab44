"""Tests for toxicity scoring on held-out labels and for feature extraction."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from likeminded.llm.boosting import fit_forest, fit_isotonic
from likeminded.llm.documents import read_table
from likeminded.llm.toxicity import fit_toxicity_model, score_toxicity
from likeminded.llm.toxicity_features import (
    CLEAN,
    TOXIC,
    UNSEEN,
    Lexicon,
    TokenizedTexts,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_docs_df,
    clean_doc_rows,
    collect_sorted_rows,
    read_sample_rows,
)
from tests.support import table

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


@pytest.fixture(scope="module")
def model(spark, larger_dir):
    labels = read_table(spark, larger_dir, "labels").where("doc_id % 3 > 0")
    return fit_toxicity_model(read_table(spark, larger_dir, "documents"), labels)


def features(text):
    # "zorblat" is a made-up insult used only for testing.
    _, terms = next(TokenizedTexts(pa.array(["zorblat"])).terms())
    lexicon = Lexicon(pd.Index(terms), np.zeros(1), np.full(1, 50.0), 0.1)
    return TokenizedTexts(pa.array([text])).features(lexicon, np.array([UNSEEN]))[0]


def test_held_out_scores_are_accurate_and_calibrated(spark, larger_dir, model):
    scores = dict(
        score_toxicity(read_table(spark, larger_dir, "documents"), model).collect()
    )
    held_out = [
        row for row in read_sample_rows(larger_dir, "labels") if row["doc_id"] % 3 == 0
    ]
    y_score, y_true = np.array(
        [(scores[row["doc_id"]], row["toxic"]) for row in held_out]
    ).T
    assert np.mean((y_score >= 0.5) == y_true) > 0.95
    assert np.mean(y_score[y_true == 1] >= 0.5) > 0.7
    assert abs(y_score.mean() - y_true.mean()) < 0.05


def test_scores_edge_case_documents(spark, model):
    scores = collect_sorted_rows(
        score_toxicity(make_docs_df(spark, EDGE_CASE_DOCS), model)
    )
    assert [doc_id for doc_id, _ in scores] == sorted(
        doc_id for doc_id, _ in clean_doc_rows(EDGE_CASE_DOCS)
    )
    assert all(0 <= score < 0.5 for _, score in scores)
    assert dict(scores)[7] == dict(scores)[8] == min(score for _, score in scores)
    assert score_toxicity(make_docs_df(spark, []), model).collect() == []


def test_fits_on_edge_case_documents_and_labels(spark):
    docs = make_docs_df(spark, EDGE_CASE_DOCS)
    labels = [
        (7, 1),
        (10, 0),
        (10, 1),
        (13, 0),
        (14, None),
        (15, 0),
        (16, 2),
        (99, 1),
        (None, 1),
    ]
    fitted_model = fit_toxicity_model(
        docs, table(spark, labels, LABELS_SCHEMA), n_trees=2
    )
    assert fitted_model.base_rate == 0.5
    assert all(
        0 <= score <= 1 for _, score in score_toxicity(docs, fitted_model).collect()
    )


@pytest.mark.parametrize(
    "marks, expected", [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, marks, expected):
    docs = make_docs_df(spark, [(1, "one"), (2, "two")])
    fitted_model = fit_toxicity_model(docs, table(spark, marks, LABELS_SCHEMA))
    assert collect_sorted_rows(score_toxicity(docs, fitted_model)) == [
        (1, expected),
        (2, expected),
    ]


@pytest.mark.parametrize(
    "text",
    [
        "you are a zorblat to me",
        "she was a z0rbl4t to me",
        "SHE WAS A ZORBLAT TO ME",
        "she was a zorblat to me!!",
        "she was a zorblat to meeee",
        "she was zorblat zorblat to me",
    ],
)
def test_each_toxicity_signal_increases_a_feature_and_decreases_none(text):
    delta = features(text) - features("she was a zorblat to me")
    assert delta.min() == 0 and delta.max() > 0


def test_lexicon_evidence_is_leave_one_out():
    lexicon = Lexicon(pd.Index([1]), np.zeros(1), np.full(1, 2.0), 0.1)
    evidence = lexicon.evidence(
        np.zeros(3, int), np.ones(3), np.array([UNSEEN, CLEAN, TOXIC])
    )
    assert evidence[0] == evidence[1] > evidence[2] == 0


def test_trees_learn_feature_interaction_and_stay_monotonic():
    rng = np.random.default_rng(0)
    x_train, x_test = rng.random((2, 3000, 4))
    noise = (x_train[:, 3] < 0.1) & (rng.random(3000) < 0.3)
    forest = fit_forest(
        x_train, (x_train[:, :2].min(axis=1) > 0.5) | noise, n_trees=20, depth=3
    )
    probabilities = forest.probability(x_test)
    assert np.mean((probabilities > 0.5) == (x_test[:, :2].min(axis=1) > 0.5)) > 0.98
    assert (
        forest.probability(x_test + rng.random(x_test.shape) / 4)
        >= probabilities - 1e-12
    ).all()


def test_isotonic_calibration_pools_ties_and_violators():
    scores, probabilities = fit_isotonic(
        np.array([1, 2, 3, 3, 4, 9]), np.array([0, 1, 0, 1, 0, 1])
    )
    assert (scores.tolist(), probabilities.tolist()) == ([1, 3, 9], [0, 0.5, 1])
