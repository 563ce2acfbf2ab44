"""Tests for CRF forward-backward inference and language identification on held-out documents."""

from itertools import pairwise, product

import numpy as np
import pytest

from likeminded.llm.crf import Posterior
from likeminded.llm.documents import read_table
from likeminded.llm.language import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpus import (
    EDGE_CASE_DOCS,
    make_docs_df,
    clean_doc_rows,
    collect_sorted_rows,
    read_sample_rows,
)
from tests.support import get_physical_plan


@pytest.fixture(scope="module")
def model(spark, larger_dir):
    return fit_language_model(
        read_table(spark, larger_dir, "documents").where("doc_id % 2 = 0")
    )


@pytest.fixture(scope="module")
def unseen(larger_dir):
    return [
        row for row in read_sample_rows(larger_dir, "documents") if row["doc_id"] % 2
    ]


def get_excerpt(rows, language, n_words=60):
    tokenized_docs = (row["text"].split() for row in rows if row["lang"] == language)
    return " ".join(
        next(words for words in tokenized_docs if len(set(words)) > 200)[:n_words]
    )


def test_forward_backward_matches_path_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([3, 0, 5, 1, 5])
    emissions, start_scores, transitions = (
        3 * rng.normal(size=shape) for shape in ((14, 3), 3, (3, 3))
    )
    expected_labels = np.zeros((14, 3))
    expected_transitions = np.zeros((3, 3))
    for start, end in pairwise([0, 3, 8, 9, 14]):
        paths = np.array(list(product(range(3), repeat=end - start)))
        positions = np.arange(start, end)
        label_pairs = (paths[:, :-1], paths[:, 1:])
        weights = np.exp(
            start_scores[paths[:, 0]]
            + emissions[positions, paths].sum(1)
            + transitions[label_pairs].sum(1)
        )
        np.add.at(expected_labels, (positions, paths), weights[:, None] / weights.sum())
        np.add.at(expected_transitions, label_pairs, weights[:, None] / weights.sum())
    posterior = Posterior(emissions, lengths, start_scores, transitions)
    np.testing.assert_allclose(posterior.labels(), expected_labels)
    np.testing.assert_allclose(posterior.transitions(), expected_transitions)


def test_held_out_accuracy(spark, model, unseen):
    docs_df = make_docs_df(spark, [(row["doc_id"], row["text"]) for row in unseen])
    predictions = {
        row.doc_id: row.lang_pred
        for row in identify_languages(docs_df, model).collect()
    }
    assert np.mean([predictions[row["doc_id"]] == row["lang"] for row in unseen]) > 0.98


def test_model_learns_to_prefer_self_transitions(model):
    assert (model.transitions.argmax(axis=1) == np.arange(len(model.languages))).all()


def test_code_switched_text_is_split_at_language_boundaries(spark, model, unseen):
    excerpts = [
        get_excerpt(unseen, "de"),
        get_excerpt(unseen, "fr", 150),
        get_excerpt(unseen, "es"),
    ]
    prediction = identify_languages(
        make_docs_df(spark, [(1, " ".join(excerpts))]), model
    ).first()
    assert prediction.lang_pred == "fr" and 0.45 < prediction.score < 0.65
    assert [span.lang for span in prediction.spans] == ["de", "fr", "es"]
    assert abs(prediction.spans[1].start - len(excerpts[0])) < 25


def test_edge_case_documents(spark, model):
    actual = collect_sorted_rows(
        identify_languages(make_docs_df(spark, EDGE_CASE_DOCS), model)
    )
    assert [row[0] for row in actual] == sorted(
        doc_id for doc_id, _ in clean_doc_rows(EDGE_CASE_DOCS)
    )
    for doc_id, language, score, n_words, spans in actual:
        if doc_id in (7, 8, 9, 17):
            assert (language, score, n_words, spans) == ("und", 0, 0, [])
        else:
            assert language in model.languages and 0.25 <= score <= 1 and spans
    assert {row[0]: row[3] for row in actual}[14] == 30_000


def test_filter_drops_only_texts_without_dominant_language(spark, model, unseen):
    multilingual_text = " ".join(
        get_excerpt(unseen, language) for language in model.languages
    )
    english_text = get_excerpt(unseen, "en")
    docs_df = make_docs_df(
        spark,
        [
            (1, english_text),
            (2, multilingual_text),
            (3, None),
            (4, "42"),
            (None, english_text),
        ],
    )
    filtered_df = filter_by_language_score(docs_df, model)
    assert filtered_df.columns == docs_df.columns and [
        row.doc_id for row in filtered_df.collect()
    ] == [1]
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_fit_on_edge_case_documents(spark):
    rows = [(*row, [None, "xx", "yy"][i % 3]) for i, row in enumerate(EDGE_CASE_DOCS)]
    docs_df = make_docs_df(spark, [*rows, (20, "123", "zz")], "lang STRING")
    model = fit_language_model(docs_df)
    assert model.languages == ["xx", "yy", "zz"]
    assert all(
        0 <= row.score <= 1 for row in identify_languages(docs_df, model).collect()
    )
    with pytest.raises(ValueError, match="over 2 languages"):
        fit_language_model(docs_df, max_languages=2)


def test_model_without_labels_predicts_undetermined_and_drops_only_blank_texts(spark):
    docs_df = make_docs_df(
        spark, [(1, "some words", None), (2, None, "en")], "lang STRING"
    )
    model = fit_language_model(docs_df)
    assert [
        row[1:3] for row in collect_sorted_rows(identify_languages(docs_df, model))
    ] == [("und", 0)] * 2
    assert [
        row.doc_id for row in filter_by_language_score(docs_df, model).collect()
    ] == [1]


def test_empty_input(spark):
    docs_df = make_docs_df(spark, [], "lang STRING")
    assert identify_languages(docs_df, fit_language_model(docs_df)).collect() == []
