"""Input features for the network, extracted from whole words and their character n-grams.

Each has two representations. *Embeddings* are learned with the network. *Evidence* features are precomputed
log-count ratios: how much more often the word, or its most discriminative n-gram, occurs in toxic training documents
(Wang and Manning, "Baselines and Bigrams", 2012). With them, a few hundred labels are enough to find the few relevant
words in a long text, and the n-grams generalize to unseen spellings.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spintally.llm.words import (
    Words,
    bounded_slices,
    hash_words,
    lengths_to_offsets,
    ranges,
)

WINDOW_WORDS, WINDOW_STRIDE = 32, 24

# N-gram lengths, in UTF-8 bytes, for embeddings and for evidence features.
EMBEDDED_GRAM = 3
EVIDENCE_GRAMS = (5, 6, 8)

# A log-count ratio and its significance, for both the word and its character n-grams.
NUM_EVIDENCE_FEATURES = 4

# Additive smoothing count per feature, split between the classes according to the base rate.
_PRIOR_PSEUDOCOUNT = 4.0
_TABLE_BITS = 18
_WORD_BATCH_SIZE = 8192

_PUNCTUATION_TO_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))
_OTHER_PUNCTUATION = "¡«»¿–—‘’‚“”„…‹›"


@dataclass(frozen=True)
class Spellings:
    """Distinct lowercase words. ``letters`` holds their concatenated bytes, with a space on both sides of each word."""

    hashes: np.ndarray
    letters: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> "Spellings":
        word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        buffer = np.frombuffer(b" " + b"  ".join(word_bytes) + b" " * 9, np.uint8)
        return cls(
            hash_words(vocabulary),
            buffer,
            lengths_to_offsets(pc.binary_length(vocabulary).to_numpy() + 2),
        )

    def grams(self, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the hash and word id of every n-gram, in bounded batches of words."""
        uint64_view = np.ndarray(self.offsets[-1], "<u8", self.letters, strides=(1,))
        for start in range(0, len(self.hashes) + 1, _WORD_BATCH_SIZE):
            offsets = self.offsets[start : start + _WORD_BATCH_SIZE + 1]
            counts = np.maximum(np.diff(offsets) - size + 1, 0)
            packed_bytes = uint64_view[offsets[0] : offsets[-1]].copy()[
                ranges(offsets[:-1] - offsets[0], counts)
            ]
            word_ids = np.repeat(
                np.arange(start, start + len(counts), dtype=np.int32), counts
            )
            yield (packed_bytes & np.uint64(256**size - 1)) * np.uint64(
                0x9E3779B97F4A7C15
            ), word_ids


@dataclass(frozen=True)
class Texts:
    """Texts tokenized into lowercase words. Punctuation acts as a delimiter and is dropped."""

    words: Words
    spellings: Spellings

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        slices = [
            _split_cased_words(batch["text"])
            for batch in bounded_slices([pa.record_batch({"text": texts})])
        ]
        slices = slices or [_split_cased_words(texts)]
        cased_vocab = pa.concat_arrays([words.vocabulary for words in slices])
        normalized = pc.utf8_trim(
            pc.utf8_lower(cased_vocab), _OTHER_PUNCTUATION
        ).dictionary_encode()
        id_maps = np.split(
            normalized.indices.to_numpy(),
            np.cumsum([len(words.vocabulary) for words in slices]),
        )
        word_ids = np.concatenate(
            [id_map[words.ids] for id_map, words in zip(id_maps, slices)]
        )
        offsets = lengths_to_offsets(
            np.concatenate([np.diff(words.offsets) for words in slices])
        )
        return cls(
            Words(normalized.dictionary, word_ids, offsets),
            Spellings.of(normalized.dictionary),
        )

    def window_bounds(
        self, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the starts, ends and per-text counts of the overlapping windows that cover the given texts."""
        starts = self.words.offsets[text_indices]
        ends = self.words.offsets[text_indices + 1]
        max_shifts = np.maximum(ends - starts - WINDOW_WORDS, 0)
        counts = (ends > starts) - (-max_shifts // WINDOW_STRIDE)
        shifts = np.minimum(
            ranges(np.zeros_like(counts), counts) * WINDOW_STRIDE,
            np.repeat(max_shifts, counts),
        )
        window_starts = np.repeat(starts, counts) + shifts
        return (
            window_starts,
            np.minimum(window_starts + WINDOW_WORDS, np.repeat(ends, counts)),
            counts,
        )

    def window_words(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word id at each time step of each window, and a mask that is false for padding."""
        positions = starts + np.arange(WINDOW_WORDS)[:, None]
        return self.words.ids.take(positions, mode="clip"), positions < ends


@dataclass(frozen=True)
class Sightings:
    """Words and n-grams that recur in toxic documents: their ``hashes`` and (``feature``, ``word``) occurrence pairs."""

    hashes: np.ndarray
    feature: np.ndarray
    word: np.ndarray

    @classmethod
    def of(cls, spellings: Spellings, doc_freqs: np.ndarray) -> "Sightings":
        """Select candidate features from ``doc_freqs``, each word's document frequency in the clean and toxic classes."""

        def select_candidates(
            batches: Iterable[tuple[np.ndarray, np.ndarray]],
        ) -> tuple[np.ndarray, np.ndarray]:
            hashes, word_ids = map(np.concatenate, zip(*batches))
            word_ids = word_ids[hashes.argsort()]
            hashes.sort()
            starts = np.flatnonzero(hashes != np.append(~hashes[:1], hashes[:-1]))
            clean_counts, toxic_counts = (
                np.add.reduceat(row[word_ids], starts, dtype=np.int32)
                for row in doc_freqs
            )
            # Use a low threshold because a feature may score higher once some documents are held out.
            is_candidate = (toxic_counts >= 2) & (
                toxic_counts * doc_freqs[0].sum()
                > 1.5 * clean_counts * doc_freqs[1].sum()
            )
            mask = np.repeat(is_candidate, np.diff(starts, append=len(hashes)))
            return hashes[mask], word_ids[mask]

        whole_words = [
            (spellings.hashes, np.arange(len(spellings.hashes), dtype=np.int32))
        ]
        candidates = map(
            select_candidates, [whole_words, *map(spellings.grams, EVIDENCE_GRAMS)]
        )
        hashes, word_ids = map(np.concatenate, zip(*candidates))
        return cls(*np.unique(hashes, return_inverse=True), word_ids)

    def evidence(self, doc_freqs: np.ndarray) -> "Evidence":
        clean_counts, toxic_counts = (
            np.bincount(self.feature, row[self.word], len(self.hashes))
            for row in doc_freqs
        )
        base_rate = (doc_freqs[1].sum() + 1) / (doc_freqs.sum() + 2)
        smoothed_counts = clean_counts + toxic_counts + _PRIOR_PSEUDOCOUNT
        toxic_rate = (toxic_counts + _PRIOR_PSEUDOCOUNT * base_rate) / smoothed_counts
        toxic_log_ratio = np.log(toxic_rate / base_rate)
        clean_log_ratio = np.log((1 - toxic_rate) / (1 - base_rate))
        significance = np.log1p(
            smoothed_counts
            * np.maximum(
                toxic_rate * toxic_log_ratio + (1 - toxic_rate) * clean_log_ratio, 0
            )
        )
        strengths = (
            np.stack(
                [toxic_log_ratio - clean_log_ratio, significance * toxic_rate], axis=1
            )
            / 2
        )
        selected = np.flatnonzero(
            (toxic_counts >= 2) & (toxic_log_ratio - clean_log_ratio > 1)
        )
        return Evidence.of(self.hashes[selected], strengths[selected])


@dataclass(frozen=True)
class Evidence:
    """Fixed-size hash table mapping feature hashes to strengths. On collision, the strongest feature is kept."""

    hashes: np.ndarray
    strengths: np.ndarray

    @classmethod
    def of(cls, hashes: np.ndarray, strengths: np.ndarray) -> "Evidence":
        table = cls(
            np.zeros(2**_TABLE_BITS, np.uint64),
            np.zeros((2**_TABLE_BITS, 2), np.float32),
        )
        strongest_first = np.argsort(-strengths[:, 0], kind="stable")
        buckets, first_indices = np.unique(
            top_bits(hashes[strongest_first], _TABLE_BITS), return_index=True
        )
        selected = strongest_first[first_indices]
        table.hashes[buckets], table.strengths[buckets] = (
            hashes[selected],
            strengths[selected],
        )
        return table

    def on(self, spellings: Spellings) -> np.ndarray:
        """Return each word's evidence features: its own strengths and the maximum strengths over its n-grams."""
        features = np.zeros((len(spellings.hashes), NUM_EVIDENCE_FEATURES), np.float32)
        word_ids, strengths = self._find(spellings.hashes)
        features[word_ids, :2] = strengths
        for ngram_hashes, ngram_word_ids in chain.from_iterable(
            map(spellings.grams, EVIDENCE_GRAMS)
        ):
            matches, strengths = self._find(ngram_hashes)
            for column in range(2):
                np.maximum.at(
                    features[:, 2 + column],
                    ngram_word_ids[matches],
                    strengths[:, column],
                )
        return features

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        buckets = top_bits(hashes, _TABLE_BITS)
        matches = np.flatnonzero(self.hashes[buckets] == hashes)
        return matches, self.strengths[buckets[matches]]


def top_bits(hashes: np.ndarray, bits: int) -> np.ndarray:
    return (hashes >> (64 - bits)).view(np.int64)


def _split_cased_words(texts: pa.Array) -> Words:
    text_bytes = texts.fill_null("").cast(pa.binary()).to_numpy(zero_copy_only=False)
    without_punctuation = pa.array(
        [text.translate(_PUNCTUATION_TO_SPACE) for text in text_bytes], pa.binary()
    )
    return Words.split(without_punctuation.view(pa.string()))
