"""Word-level language identification with a linear-chain conditional random field (CRF).

A word is a run of letters. Its affixes, character n-grams and lexicon entry provide per-language
emission scores, learned transition scores model switches between languages, and forward-backward
combines the two over the whole text. As a result, mixed-language text is segmented into spans, and
a short word shared by several languages is labelled from its context.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from likeminded.llm.batches import (
    Batches,
    Columns,
    iter_text_chunks,
    configure_worker_pythonpath,
    map_partitions,
    lengths_to_offsets,
    lengths_to_parent_indices,
    expand_ranges,
    find_run_offsets,
    build_struct_lists,
)
from likeminded.llm.crf import Posterior
from likeminded.llm.documents import select_texts
from likeminded.llm.words import LETTER, Characters, Words, mix64
from likeminded.operators.ranking import top_k

UNDETERMINED = "und"

_FEATURE_BITS = 17
_AFFIX_LETTERS = (1, 2, 3, 4)
_NGRAM_LETTERS = (1, 2, 3)
_LEXICON_MIN_COUNT = 3

_EPOCHS = 3
_MIN_STEPS = 60
_LEARNING_RATE = 0.1
_FRAGMENT_WORDS = 12
_FRAGMENTS_PER_STEP = 512
_SPLICE_FRACTION = 0.3

# Size of each prediction chunk, measured as bytes of text times number of languages.
_CHUNK_CELLS = 6 << 20
_RESULT_SCHEMA = (
    "doc_id BIGINT, lang_pred STRING, score DOUBLE, n_words BIGINT, "
    "spans ARRAY<STRUCT<start: BIGINT, end: BIGINT, lang: STRING>>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A fitted CRF. ``lexicon`` maps the hash of each frequent word to its most common language."""

    languages: list[str]
    lexicon: pd.Series
    weights: np.ndarray
    start: np.ndarray
    transitions: np.ndarray

    def scores(self, word_indices: np.ndarray, feature_ids: np.ndarray) -> np.ndarray:
        """Return each word's emission score per language, given (word index, feature ID) pairs."""
        return np.column_stack(
            [np.bincount(word_indices, row[feature_ids]) for row in self.weights]
        )


def fit_language_model(
    docs: DataFrame,
    docs_per_language: int = 1000,
    excerpt_chars: int = 600,
    max_languages: int = 256,
    seed: int = 0,
) -> LanguageModel:
    """Fit a model on the ``text`` of the documents labelled with a ``lang``.

    Training uses a bounded stratified sample: at most ``docs_per_language`` documents per language,
    and ``excerpt_chars`` characters from a random offset in each. Labels are per document, so
    code-switched examples are synthesised by splicing fragments of the excerpts. The language
    priors, which decide very short texts, are computed over all documents.

    Rows with a null ``lang`` or an empty text are skipped; if none remain, the model has no
    languages. The model takes half a megabyte per language, so finding more than
    ``max_languages`` raises ``ValueError``.
    """
    labelled = select_texts(docs, "lang").where("lang IS NOT NULL AND text <> ''")
    counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(
            f"The documents are labelled with over {max_languages} languages"
        )
    if not counts:
        return LanguageModel(
            [], pd.Series(), np.empty((0, 0)), np.empty(0), np.empty((0, 0))
        )

    label = F.array_position(F.lit(list(counts)), F.col("lang")) - 1
    sample_key = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40))
    fractions = F.lit([2 * docs_per_language / n for n in counts.values()])
    start = 1 + sample_key % F.greatest(F.length("text") - excerpt_chars + 1, F.lit(1))
    excerpts = labelled.where(
        sample_key < F.get(fractions, label.cast("int")) * (1 << 40)
    ).select(
        label.alias("label"),
        sample_key.alias("draw"),
        F.substr("text", start, F.lit(excerpt_chars)),
    )
    sample = top_k(
        excerpts.toDF("label", "draw", "text"), ["label"], ["draw"], docs_per_language
    )
    sample = sample.toArrow().sort_by([("draw", "ascending"), ("text", "ascending")])

    words = Words(Characters(sample["text"].combine_chunks()), LETTER)
    model = _train(list(counts), words, sample["label"].to_numpy()[words.text], seed)
    totals = np.array(list(counts.values()))
    model.start[:] += np.log(totals / np.minimum(totals, docs_per_language))
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``n_words`` and ``spans`` for each row.

    ``lang_pred`` is the language with the highest expected fraction of the words, with ties broken
    by name, and ``score`` is that fraction. ``spans`` holds ``start``, ``end`` (in code points, end
    exclusive) and ``lang`` for each run of words with the same most likely language.

    A text that is null or has no letters is labelled ``und`` with score 0, as is every text if the
    model has no languages. Texts are labelled in full regardless of length. Each repeated input row
    gets its own result. Other columns and rows with a null ``doc_id`` are ignored. Empty input
    returns an empty result.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def predict_partition(batches: Batches) -> Iterator[Columns]:
        for chunk in _chunk_by_length(batches, broadcast_model.value):
            yield chunk["doc_id"], *_predict_languages(
                chunk["text"], broadcast_model.value
            )

    return map_partitions(select_texts(docs), predict_partition, _RESULT_SCHEMA)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Return the rows whose :func:`identify_languages` score is at least ``min_score``.

    All columns are preserved. If the model has no languages, only texts without letters are
    rejected. Rows are scored within their input partitions, so no shuffle is needed.
    """
    configure_worker_pythonpath(docs.sparkSession)
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    threshold = min_score if model.languages else 0.0

    @F.arrow_udf("boolean")
    def is_accepted(texts: pa.Array) -> pa.Array:
        accepted = np.zeros(len(texts), bool)
        batch = pa.record_batch({"row": np.arange(len(texts)), "text": texts})
        for chunk in _chunk_by_length([batch], broadcast_model.value):
            _, score, n_words, _ = _predict_languages(
                chunk["text"], broadcast_model.value
            )
            accepted[chunk["row"].to_numpy()] = (n_words > 0) & (score >= threshold)
        return pa.array(accepted)

    return docs.where(
        F.isnotnull("doc_id") & is_accepted(F.coalesce("text", F.lit("")))
    )


def _chunk_by_length(
    batches: Batches, model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    """Chunk texts by similar length, since a chunk takes one step per word of its longest text."""
    sorted_batches = (
        batch.take(pc.sort_indices(pc.binary_length(batch["text"])))
        for batch in batches
    )
    return iter_text_chunks(
        sorted_batches, _CHUNK_CELLS // max(len(model.languages), 4)
    )


def _predict_languages(texts: pa.Array, model: LanguageModel) -> Columns:
    characters = Characters(texts)
    words = Words(characters, LETTER)
    n_texts = len(texts)
    if not model.languages or not len(words.starts):
        return [UNDETERMINED] * n_texts, np.zeros(n_texts), words.counts, [[]] * n_texts
    vocab_ids, unique_indices = _factorize_words(words)
    emissions = model.scores(*_extract_features(words, unique_indices, model.lexicon))[
        vocab_ids
    ]
    marginals = Posterior(
        emissions, words.counts, model.start, model.transitions
    ).labels()

    language_names = pa.array([*model.languages, UNDETERMINED])
    expected_counts = np.column_stack(
        [np.bincount(words.text, probs, n_texts) for probs in marginals.T]
    )
    text_labels = np.where(
        words.counts > 0, expected_counts.argmax(axis=1), len(model.languages)
    )
    score = np.minimum(expected_counts.max(axis=1) / np.maximum(words.counts, 1), 1.0)

    word_labels = marginals.argmax(axis=1)
    run_offsets = find_run_offsets(words.text, word_labels)
    first_words = run_offsets[:-1]
    last_words = run_offsets[1:] - 1
    text_offsets = characters.offsets[words.text[first_words]]
    spans = build_struct_lists(
        words.text[first_words],
        n_texts,
        start=words.starts[first_words] - text_offsets,
        end=words.ends[last_words] - text_offsets,
        lang=language_names.take(word_labels[first_words]),
    )
    return language_names.take(text_labels), score, words.counts, spans


def _factorize_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's vocabulary ID and the index of one occurrence of each distinct word."""
    vocab_ids, unique_hashes = pd.factorize(words.hashes)
    unique_indices = np.empty(len(unique_hashes), int)
    unique_indices[vocab_ids] = np.arange(len(vocab_ids))
    return vocab_ids, unique_indices


def _extract_features(
    words: Words, indices: np.ndarray, lexicon: pd.Series
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected words' features as (position in ``indices``, hashed feature) pairs."""
    starts = words.starts[indices]
    ends = words.ends[indices]
    hashes = words.hashes[indices]
    lexicon_labels = lexicon.reindex(hashes, fill_value=-1).to_numpy()
    word_features = [
        (lexicon_labels + 1).astype(np.uint64),
        hashes * (lexicon_labels >= 0),
        *(
            words.hash_span(starts, np.minimum(starts + n, ends))
            for n in _AFFIX_LETTERS
        ),
        *(words.hash_span(np.maximum(ends - n, starts), ends) for n in _AFFIX_LETTERS),
    ]
    positions = expand_ranges(starts, ends - starts)
    parent_indices = lengths_to_parent_indices(ends - starts)
    word_ends = ends[parent_indices]
    ngram_features = [
        words.hash_span(positions, np.minimum(positions + n, word_ends))
        for n in _NGRAM_LETTERS
    ]
    feature_ids = [
        mix64(values + np.uint64(template << 16)) >> np.uint64(64 - _FEATURE_BITS)
        for template, values in enumerate(word_features + ngram_features)
    ]
    word_indices = [np.arange(len(indices))] * len(word_features) + [
        parent_indices
    ] * len(ngram_features)
    return np.concatenate(word_indices), np.concatenate(feature_ids).view(np.int64)


def _train(
    languages: list[str], words: Words, labels: np.ndarray, seed: int
) -> LanguageModel:
    """Maximise the conditional likelihood of spliced examples with AdaGrad."""
    n_labels = len(languages)
    vocab_ids, unique_indices = _factorize_words(words)
    counts = np.bincount(
        vocab_ids * n_labels + labels, minlength=len(unique_indices) * n_labels
    )
    counts = counts.reshape(-1, n_labels)
    is_frequent = counts.sum(axis=1) >= _LEXICON_MIN_COUNT
    lexicon = pd.Series(
        counts[is_frequent].argmax(axis=1), words.hashes[unique_indices[is_frequent]]
    )
    weights = np.zeros((n_labels, 1 << _FEATURE_BITS), np.float32)
    start = np.zeros(n_labels)
    transitions = np.zeros((n_labels, n_labels))
    model = LanguageModel(languages, lexicon, weights, start, transitions)

    grad_sq_sums = [np.ones_like(param) for param in (weights, start, transitions)]
    for batch_indices, lengths in _generate_spliced_batches(
        words, np.random.default_rng(seed)
    ):
        word_indices, feature_ids = _extract_features(words, batch_indices, lexicon)
        posterior = Posterior(
            model.scores(word_indices, feature_ids), lengths, start, transitions
        )
        targets = np.eye(n_labels)[labels[batch_indices]]
        sequence_starts = lengths_to_offsets(lengths)[:-1]
        errors, non_starts = targets - posterior.labels(), np.delete(
            np.arange(len(batch_indices)), sequence_starts
        )
        gradients = (
            np.stack(
                [
                    np.bincount(feature_ids, e[word_indices], weights.shape[1])
                    for e in errors.T
                ]
            ),
            errors[sequence_starts].sum(axis=0),
            targets[non_starts - 1].T @ targets[non_starts] - posterior.transitions(),
        )
        for param, gradient, grad_sq_sum in zip(
            (weights, start, transitions), gradients, grad_sq_sums
        ):
            grad_sq_sum += gradient**2
            param += _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    return model


def _generate_spliced_batches(
    words: Words, rng: np.random.Generator
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (word indices, lengths) batches of sequences of one or more random text fragments."""
    n_words, epochs, steps = len(words.starts), 0, 0
    while n_words and (epochs < _EPOCHS or steps < _MIN_STEPS):
        boundaries = np.union1d(
            words.first, np.flatnonzero(rng.random(n_words) < 1 / _FRAGMENT_WORDS)
        )
        shuffled = rng.permutation(len(boundaries) - 1)
        for start, end in pairwise(
            [*range(0, len(shuffled), _FRAGMENTS_PER_STEP), len(shuffled)]
        ):
            fragments = shuffled[start:end]
            sizes = boundaries[fragments + 1] - boundaries[fragments]
            sequence_starts = np.union1d(
                [0], np.flatnonzero(rng.random(len(sizes)) > _SPLICE_FRACTION)
            )
            yield expand_ranges(boundaries[fragments], sizes), np.add.reduceat(
                sizes, sequence_starts
            )
            steps += 1
        epochs += 1
