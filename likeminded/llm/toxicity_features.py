"""Dense features for the toxicity model. Each one increases with a toxicity signal."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from likeminded.llm.words import (
    CAPITAL,
    DIGIT,
    LETTER,
    PUNCTUATION,
    Characters,
    SpanHasher,
    Words,
    mix64,
)

# Second-person pronouns and possessives in English, French, German and Spanish.
SECOND_PERSON = (
    "you your yours yourself yourselves u ur "
    "tu toi ton ta tes vous votre vos "
    "du dich dir dein deine deinen deiner euch euer eure "
    "tú ti tus contigo usted ustedes vosotros"
)
# Leetspeak characters and the letters they replace.
LEETSPEAK_MAP = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

# A text's label when the lexicon was trained; UNSEEN if it was not a training example.
CLEAN, TOXIC, UNSEEN = 0, 1, 2
# Minimum log-likelihood ratio, in nats, for each lexicon tier.
TIERS = (4.0, 7.0, 12.0, 30.0)

_STEM_LETTERS = (5, 7)
_NEARBY_WORDS = 4
_SIGNATURE_WORDS = 5
# Smoothing added to the word count in rates, so that one word can't dominate a very short text.
_PRIOR_WORDS = 10


@dataclass(frozen=True)
class Lexicon:
    """Hashed words and stems, with their total weight in ``clean`` and in ``toxic`` examples."""

    terms: pd.Index
    clean: np.ndarray
    toxic: np.ndarray
    base_rate: float

    def evidence(
        self, term_idx: np.ndarray, weight: np.ndarray, train_labels: np.ndarray
    ) -> np.ndarray:
        """Return the log-likelihood ratio against the base rate for strongly toxic terms, else 0.

        A training example's own ``weight`` is subtracted to avoid target leakage from rare words.
        """
        clean = np.maximum(
            self.clean[term_idx] - weight * (train_labels == CLEAN), 1e-9
        )
        toxic = np.maximum(
            self.toxic[term_idx] - weight * (train_labels == TOXIC), 1e-9
        )
        toxic_rate = toxic / (clean + toxic)
        base_rate = self.base_rate
        llr = toxic * np.log(toxic_rate / base_rate) + clean * np.log(
            clean / (clean + toxic) / (1 - base_rate)
        )
        return np.where(
            (toxic_rate > (1 + 2 * base_rate) / 3) & (llr >= TIERS[0]), llr, 0.0
        )


class TokenizedTexts:
    """A batch of non-null texts split into words, with leetspeak between letters normalized."""

    def __init__(self, texts: pa.Array):
        self.characters = characters = Characters(texts)
        self.letters = characters.are(LETTER)
        self.disguises = characters.are(DIGIT | PUNCTUATION)
        self.disguises[:1] = False
        self.disguises[1:-1] &= self.letters[:-2] & self.letters[2:]
        positions = np.flatnonzero(self.disguises)
        original_codes = characters.codes[positions]
        self.disguises[
            positions[np.isin(original_codes, [ord(joiner) for joiner in "'’-"])]
        ] = False
        for leet_char, letter in LEETSPEAK_MAP.items():
            matches = positions[original_codes == ord(leet_char)]
            characters.codes[matches], characters.classes[matches] = ord(letter), LETTER
        self.words = Words(characters, LETTER)

    def terms(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield word indices and term hashes for whole words, then for each stem length."""
        words = self.words
        yield np.arange(len(words.starts)), words.hashes.view(np.int64)
        for stem_length in _STEM_LETTERS:
            word_idx = np.flatnonzero(words.ends - words.starts >= stem_length)
            starts = words.starts[word_idx]
            yield word_idx, mix64(words.hash_span(starts, starts + stem_length)).view(
                np.int64
            )

    def signatures(self) -> np.ndarray:
        """Return each text's MinHash over word shingles, which near-duplicates tend to share."""
        words = self.words
        starts = np.arange(len(words.starts))
        ends = np.minimum(starts + _SIGNATURE_WORDS, words.first[words.text + 1])
        starts = np.maximum(ends - _SIGNATURE_WORDS, words.first[words.text])
        min_hashes = np.full(len(words.counts), np.iinfo(np.int64).max)
        np.minimum.at(
            min_hashes,
            words.text,
            SpanHasher(words.hashes)(starts, ends).view(np.int64),
        )
        return min_hashes

    def term_weights(self, labels: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the distinct terms with their clean weight, toxic weight and toxic text count."""
        word_idx, term_hashes = map(np.concatenate, zip(*self.terms()))
        term_idx, terms = pd.factorize(term_hashes)
        term_idx, text_idx, counts = self._per_text(term_idx, word_idx)
        is_toxic = labels[text_idx] == TOXIC
        contributions = (
            _weight(counts) * ~is_toxic,
            _weight(counts) * is_toxic,
            is_toxic,
        )
        return terms, *(
            np.bincount(term_idx, weights, len(terms)) for weights in contributions
        )

    def features(self, lexicon: Lexicon, train_labels: np.ndarray) -> np.ndarray:
        """Return one feature row per text. ``train_labels`` marks each CLEAN, TOXIC or UNSEEN."""
        return np.column_stack(
            [*self._lexicon_features(lexicon, train_labels), *self._style_features()]
        )

    def _lexicon_features(
        self, lexicon: Lexicon, train_labels: np.ndarray
    ) -> Iterator[np.ndarray]:
        words, n_texts = self.words, len(train_labels)
        n_words = words.counts + _PRIOR_WORDS
        pronoun_idx = np.flatnonzero(
            pd.Index(words.hashes).isin(_hash_words(SECOND_PERSON))
        )
        yield np.bincount(words.text[pronoun_idx], minlength=n_texts) / n_words
        for word_idx, term_hashes in self.terms():
            term_idx = lexicon.terms.get_indexer(term_hashes)
            word_idx = word_idx[term_idx >= 0]
            term_idx = term_idx[term_idx >= 0]
            pair_term_idx, text_idx, counts = self._per_text(term_idx, word_idx)
            evidence = lexicon.evidence(
                pair_term_idx, _weight(counts), train_labels[text_idx]
            )
            for threshold in TIERS:
                yield np.bincount(
                    text_idx, counts * (evidence >= threshold), n_texts
                ) / n_words
            yield np.bincount(
                text_idx, counts * np.log1p(evidence) ** 3, n_texts
            ) / n_words
            yield np.bincount(text_idx, evidence >= TIERS[1], n_texts)
            near_pronoun = np.flatnonzero(self._is_near(word_idx, pronoun_idx))
            targeted_pairs = (
                term_idx[near_pronoun] * n_texts + words.text[word_idx[near_pronoun]]
            )
            is_targeted = np.isin(pair_term_idx * n_texts + text_idx, targeted_pairs)
            yield np.bincount(text_idx, is_targeted & (evidence >= TIERS[1]), n_texts)

    def _per_text(
        self, term_idx: np.ndarray, word_idx: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the term index, text index and count of each distinct (term, text) pair."""
        n_texts = len(self.words.counts)
        pairs, counts = np.unique(
            term_idx * n_texts + self.words.text[word_idx], return_counts=True
        )
        return *np.divmod(pairs, n_texts), counts

    def _is_near(self, word_idx: np.ndarray, anchor_idx: np.ndarray) -> np.ndarray:
        """Return a mask of the words within ``_NEARBY_WORDS`` of an anchor in the same text."""
        is_near = np.zeros(len(word_idx), bool)
        insertion_points = np.searchsorted(anchor_idx, word_idx)
        for positions in (
            (insertion_points - 1, insertion_points) if len(anchor_idx) else ()
        ):
            neighbour_idx = anchor_idx[np.clip(positions, 0, len(anchor_idx) - 1)]
            same_text = self.words.text[neighbour_idx] == self.words.text[word_idx]
            is_near |= same_text & (np.abs(neighbour_idx - word_idx) <= _NEARBY_WORDS)
        return is_near

    def _style_features(self) -> Iterator[np.ndarray]:
        characters = self.characters
        codes = self.characters.codes
        n_words = self.words.counts + _PRIOR_WORDS
        n_characters = np.diff(characters.offsets)
        n_letters = np.bincount(
            self.words.text, self.words.ends - self.words.starts, len(n_words)
        )
        is_elongated = np.zeros(len(codes), bool)
        is_elongated[2:] = (
            self.letters[2:] & (codes[2:] == codes[1:-1]) & (codes[2:] == codes[:-2])
        )
        yield characters.count(characters.are(CAPITAL)) / np.maximum(n_letters, 1)
        yield characters.count(characters.are(PUNCTUATION)) / n_characters
        yield characters.count((codes == ord("!")) | (codes == ord("?"))) / n_words
        yield characters.count(self.disguises) / n_words
        yield characters.count(is_elongated) / n_words


def _weight(counts: np.ndarray) -> np.ndarray:
    """Return sublinear term frequency weights, since each repeat is less informative."""
    return np.floor(np.log2(counts)) + 1


def _hash_words(text: str) -> np.ndarray:
    return Words(Characters(pa.array([text])), LETTER).hashes
