"""Dense feature extraction for toxicity classification."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from txnscore.llm.kernels.text import (
    Texts,
    Words,
    byte_class,
    leading_bytes,
    mix64,
    shingle_hashes,
)

# Common insults and second-person words in English, German, French and Spanish.
INSULTS = """
    asshole bastard bitch cretin dumb dumbass fuck fucking idiot idiots imbecile jerk loser moron scum shit stupid
    arschloch depp dummkopf trottel vollidiot abruti connard connasse crétin imbécile salaud
    cabrón estúpido gilipollas idiota imbécil pendejo
"""
SECOND_PERSON = "you your yours yourself du dich dir dein deine tu toi ton vous votre tú usted ustedes vosotros"

# Leetspeak characters and the letters they represent.
_LOOKALIKES, _MEANT = b"013457@$!*", b"oieastasiu"
_IS_LOOKALIKE = byte_class(_LOOKALIKES)
_LOOKALIKE_TRANSLATION = np.frombuffer(bytes.maketrans(_LOOKALIKES, _MEANT), np.uint8)

# The lexicon matches whole words and, to cover inflections, prefixes of these byte lengths.
_STEM_BYTES = (4, 5, 6, 7, 8)
# Lexicon features are computed at several log-likelihood ratio thresholds; the trees learn which are reliable.
EVIDENCE_TIERS = (4.0, 7.0, 12.0, 20.0)
_SALIENT_SHARE = 1 / 400
_FILTER_BITS = 20


class Reading(NamedTuple):
    """Tokenised, lowercased texts, with look-alike characters inside words normalised to letters."""

    words: Words
    hashes: np.ndarray
    disguised: np.ndarray

    @classmethod
    def of(cls, texts: Texts) -> "Reading":
        is_letter = texts.is_letter()
        normalised = texts.lowered()
        is_obfuscated = np.zeros(len(is_letter) + 1, bool)
        infix_positions = (
            np.flatnonzero(
                is_letter[:-2]
                & is_letter[2:]
                & ~is_letter[1:-1]
                & (normalised.data[1:-1] != ord(" "))
            )
            + 1
        )
        is_obfuscated[
            infix_positions[_IS_LOOKALIKE[normalised.data[infix_positions]]]
        ] = True
        is_obfuscated[texts.bounds] = is_obfuscated[texts.bounds - 1] = False
        is_obfuscated = is_obfuscated[:-1]
        normalised.data[is_obfuscated] = _LOOKALIKE_TRANSLATION[
            normalised.data[is_obfuscated]
        ]
        words = normalised.runs(is_letter | is_obfuscated)
        return cls(words, words.hashes(), is_obfuscated)

    def stems(self) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return (word indices, stem hashes) for whole words and for each prefix length."""
        prefixes = self.words.heads()
        stems = [(np.arange(len(self.hashes)), self.hashes)]
        for size in _STEM_BYTES:
            word_indices = np.flatnonzero(self.words.lengths >= size)
            stems.append(
                (word_indices, mix64(leading_bytes(prefixes[word_indices], size)))
            )
        return stems

    def among(self, word_list: str) -> np.ndarray:
        """Return the indices of the words that appear in `word_list`."""
        list_hashes = Reading.of(Texts.of(pa.array([word_list]))).hashes
        return np.flatnonzero(
            Lexicon(list_hashes, np.ones(len(list_hashes))).look_up(self.hashes)
        )


class Lexicon:
    """A lookup table from stem hashes to toxicity evidence scores."""

    def __init__(self, stems: np.ndarray, evidence: np.ndarray):
        order = np.argsort(stems)
        self.stems = stems[order]
        self.evidence = evidence[order]

    def look_up(self, stems: np.ndarray) -> np.ndarray:
        """Return the evidence score for each stem, or 0 for unknown stems."""
        shift = np.uint64(64 - _FILTER_BITS)
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[self.stems >> shift] = True
        candidates = np.flatnonzero(prefilter[(stems >> shift).view(np.int64)])
        positions = np.searchsorted(self.stems[:-1], stems[candidates])
        evidence = np.zeros(len(stems))
        evidence[candidates] = np.where(
            self.stems[positions] == stems[candidates], self.evidence[positions], 0
        )
        return evidence


def salient_stems(texts: Texts) -> list[np.ndarray]:
    """Return each text's frequent stem hashes. Frequency matters as long texts contain most stems by chance."""
    tokens = Reading.of(texts)
    stems_by_kind = [
        np.split(stems, np.searchsorted(word_indices, tokens.words.bounds[1:-1]))
        for word_indices, stems in tokens.stems()
    ]
    stem_counts = (
        np.unique_counts(np.concatenate(text_stems))
        for text_stems in zip(*stems_by_kind)
    )
    min_counts = np.diff(tokens.words.bounds) * _SALIENT_SHARE
    return [
        stems[counts >= min_count].view(np.int64)
        for (stems, counts), min_count in zip(stem_counts, min_counts)
    ]


def family_keys(texts: Texts) -> list[int]:
    """Return each text's minimum word-trigram hash (MinHash), which most of its near-duplicates share."""
    tokens = Reading.of(texts)
    hashes_by_text = np.split(tokens.hashes, tokens.words.bounds[1:-1])
    return [
        int(shingle_hashes(hashes, 3).view(np.int64).min()) if len(hashes) else 0
        for hashes in hashes_by_text
    ]


def features(texts: Texts, lexicon: Lexicon) -> np.ndarray:
    """Compute a feature matrix with one row per text.

    Features cover length, lexicon hit densities, proximity to second-person words, and the rates of uppercase
    letters, punctuation and obfuscation.
    """
    tokens = Reading.of(texts)
    text_indices = tokens.words.owners()
    n_words = np.diff(tokens.words.bounds)
    n_bytes = np.diff(texts.bounds) + 1

    def count_per_text(
        word_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(text_indices[word_indices], weights, len(n_words))

    evidence = np.zeros(len(text_indices))
    for word_indices, stems in tokens.stems():
        evidence[word_indices] = np.maximum(
            evidence[word_indices], lexicon.look_up(stems)
        )
    evidence[tokens.among(INSULTS)] = EVIDENCE_TIERS[-1]

    columns = [np.log1p(n_words)]
    for threshold in EVIDENCE_TIERS:
        hits = np.flatnonzero(evidence >= threshold)
        distinct_hits = hits[
            np.unique(
                tokens.hashes[hits] + text_indices[hits].view(np.uint64),
                return_index=True,
            )[1]
        ]
        # The second density is smoothed so that a single hit in a very short text doesn't inflate it.
        columns += [
            count_per_text(distinct_hits),
            count_per_text(hits) / (n_words + 1),
            count_per_text(hits) / (n_words + 100),
        ]

    hits = np.flatnonzero(evidence >= EVIDENCE_TIERS[1])
    second_person = tokens.among(SECOND_PERSON)
    columns += [
        count_per_text(second_person) / (n_words + 1),
        count_per_text(
            hits, _inverse_distance_to_nearest(hits, second_person, text_indices)
        )
        / (count_per_text(hits) + 1),
    ]

    data, is_letter = texts.data, texts.is_letter()
    is_elongated = np.zeros(len(data) + 2, bool)
    is_elongated[2:-2] = (
        is_letter[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
    )
    is_elongated[texts.bounds] = is_elongated[texts.bounds + 1] = False
    is_punctuation = texts.between("!", "~") & ~is_letter & ~texts.between("0", "9")
    is_emphasis = (data == ord("!")) | (data == ord("?"))
    masks = [
        texts.between("A", "Z"),
        is_punctuation,
        is_emphasis,
        tokens.disguised,
        is_elongated[:-2],
    ]
    return np.column_stack(columns + [texts.tally(mask) / n_bytes for mask in masks])


def _inverse_distance_to_nearest(
    word_indices: np.ndarray, target_indices: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Return each word's inverse distance to the nearest target word in the same text, or 0 if there is none."""
    if not len(target_indices):
        return np.zeros(len(word_indices))
    neighbours = target_indices.take(
        np.searchsorted(target_indices, word_indices) - np.array([[0], [1]]),
        mode="clip",
    )
    return (
        (text_indices[neighbours] == text_indices[word_indices])
        / np.maximum(np.abs(neighbours - word_indices), 1)
    ).max(axis=0)
