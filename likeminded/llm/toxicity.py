"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The features are term densities per lexicon tier, proximity of lexicon terms to second-person
pronouns, and the rates of capitals, punctuation and obfuscated spelling. The lexicon is learned
from the labelled data, so it covers the same languages. Scores are non-decreasing in every feature.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeminded.llm.batches import Columns, map_text_chunks
from likeminded.llm.boosting import Forest, fit_forest, fit_isotonic
from likeminded.llm.documents import select_texts
from likeminded.llm.toxicity_features import UNSEEN, Lexicon, TokenizedTexts
from likeminded.operators.ranking import take_ordered, top_k
from likeminded.workspace import materialize

# Minimum term frequency per word of toxic text. Each word yields at most three terms, so this caps
# the lexicon at three million entries.
_MIN_TERM_RATE = 1e-6
_FOLDS = 4
# Points on the identity line, used as a calibration prior where examples are sparse.
_DIAGONAL = np.linspace(0, 1, 21)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. Only ``base_rate`` is set unless training saw both classes."""

    base_rate: float
    lexicon: Lexicon | None = None
    forests: tuple[Forest, ...] = ()
    calibration: tuple[np.ndarray, np.ndarray] | None = None


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    n_trees: int = 30,
    max_depth: int = 3,
    seed: int = 0,
) -> ToxicityModel:
    """Fit a model on the documents whose ``toxic`` value in ``labels`` is 1 or 0.

    Training uses a sample of at most ``max_examples`` documents. Lexicon learning and feature
    extraction run in Spark, so feature rows are collected instead of text. Four forests are fitted
    by 4-fold cross-validation, and their out-of-fold scores are used for calibration.

    Duplicates with the same label count once, as do most near-duplicates. Other label values and
    labels without a document are ignored. Conflicting labels for a document resolve to 1.
    """
    examples = _sample_examples(docs, labels, max_examples, seed)
    label_stats = examples.selectExpr("coalesce(avg(label), 0)", "sum(label * n_words)")
    base_rate, n_toxic_words = label_stats.first()
    if base_rate in (0.0, 1.0):
        return ToxicityModel(base_rate)
    lexicon = _learn_lexicon(examples, base_rate, _MIN_TERM_RATE * n_toxic_words)
    lexicon_bc = docs.sparkSession.sparkContext.broadcast(lexicon)

    def extract_features(chunk: pa.RecordBatch) -> Columns:
        features = TokenizedTexts(chunk["text"]).features(
            lexicon_bc.value, chunk["label"].to_numpy()
        )
        return chunk["doc_id"], chunk["label"], features.tolist()

    features_df = map_text_chunks(
        examples, extract_features, "doc_id BIGINT, label INT, features ARRAY<DOUBLE>"
    )
    rows = features_df.toArrow().sort_by(
        [("label", "ascending"), ("doc_id", "ascending")]
    )
    features = np.stack(rows["features"].to_numpy())
    targets = rows["label"].to_numpy()
    forests, oof_scores = [], np.empty(len(rows))
    for fold in range(_FOLDS):
        is_holdout = np.arange(len(rows)) % _FOLDS == fold
        forests.append(
            fit_forest(features[~is_holdout], targets[~is_holdout], n_trees, max_depth)
        )
        oof_scores[is_holdout] = forests[-1].probability(features[is_holdout])
    calibration = fit_isotonic(
        np.append(oof_scores, _DIAGONAL), np.append(targets, _DIAGONAL)
    )
    return ToxicityModel(base_rate, lexicon, tuple(forests), calibration)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``score``, its probability of being labelled toxic.

    Only the text is used, without truncation. Null and empty texts get the lowest possible score.
    A model trained on one class always predicts that class, and one trained on no data predicts 0.
    Duplicate rows get the same score. Other columns are ignored, as are rows without a
    ``doc_id``. Empty input returns an empty result.
    """
    if not model.forests:
        return select_texts(docs).select(
            "doc_id", F.lit(model.base_rate).alias("score")
        )
    model_bc = docs.sparkSession.sparkContext.broadcast(model)

    def score_chunk(chunk: pa.RecordBatch) -> Columns:
        local_model = model_bc.value
        features = TokenizedTexts(chunk["text"]).features(
            local_model.lexicon, np.full(len(chunk), UNSEEN)
        )
        raw_scores = np.mean(
            [forest.probability(features) for forest in local_model.forests], axis=0
        )
        return chunk["doc_id"], np.interp(raw_scores, *local_model.calibration)

    return map_text_chunks(
        select_texts(docs), score_chunk, "doc_id BIGINT, score DOUBLE"
    )


def _sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int, seed: int
) -> DataFrame:
    """Sample and deduplicate training examples. Sampling by id avoids shuffling unsampled text."""
    valid_labels = (
        labels.where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.expr("int(max(toxic)) label"))
    )
    matched_labels = valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
    candidates = materialize(
        matched_labels.withColumn("draw", F.xxhash64("doc_id", F.lit(seed)))
    )
    sampled_labels = take_ordered(candidates, ["draw"], max_examples).drop("draw")

    def add_signatures(chunk: pa.RecordBatch) -> Columns:
        tokenized = TokenizedTexts(chunk["text"])
        return *chunk.columns, tokenized.words.counts, tokenized.signatures()

    sample = select_texts(docs).join(F.broadcast(materialize(sampled_labels)), "doc_id")
    schema = "doc_id BIGINT, text STRING, label INT, n_words BIGINT, signature BIGINT"
    with_signatures = map_text_chunks(sample, add_signatures, schema)
    return materialize(top_k(with_signatures, ["signature", "label"], ["doc_id"], 1))


def _learn_lexicon(examples: DataFrame, base_rate: float, min_weight: float) -> Lexicon:
    """Build a lexicon of terms overrepresented in toxic examples and found in at least two."""

    def compute_term_weights(chunk: pa.RecordBatch) -> Columns:
        return TokenizedTexts(chunk["text"]).term_weights(chunk["label"].to_numpy())

    term_stats = (
        map_text_chunks(
            examples,
            compute_term_weights,
            "term BIGINT, clean DOUBLE, toxic DOUBLE, n_toxic DOUBLE",
        )
        .groupBy("term")
        .agg(*(F.sum(name).alias(name) for name in ("clean", "toxic", "n_toxic")))
        .where(f"n_toxic > 1 AND toxic >= {min_weight}D")
        .where(f"toxic > (clean + toxic) * {(1 + 3 * base_rate) / 4}D")
        .toArrow()
    )
    terms, clean_weights, toxic_weights = (
        term_stats[name].to_numpy() for name in ("term", "clean", "toxic")
    )
    return Lexicon(pd.Index(terms), clean_weights, toxic_weights, base_rate)
