"""Train the network from document labels, and score texts by their most toxic windows."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from spintally.llm.jaccard.shingles import shingle_sets
from spintally.llm.toxicity.inputs import (
    EMBEDDED_GRAM,
    NUM_EVIDENCE_FEATURES,
    Evidence,
    Sightings,
    Spellings,
    Texts,
    top_bits,
)
from spintally.llm.toxicity.network import (
    Adam,
    ForwardPass,
    Weights,
    init_weights,
    sigmoid,
)
from spintally.llm.toxicity.pooling import (
    MAX_POOLING_WEIGHTS,
    fit_pooling,
    peak_windows,
    pooling_features,
)
from spintally.llm.words import bounded_slices, lengths_to_offsets, ranges

_WINDOWS_AT_ONCE, _TEXTS_AT_ONCE = 1024, 32


@dataclass(frozen=True)
class TrainingConfig:
    """The sample that the model learns from, its size, and its schedule.

    Of each class, the sample has at most ``max_documents`` whole documents with ``max_chars`` characters between
    them, none longer than ``max_text_chars``. That bounds the memory and time of training, however many labels
    there are. Scoring has no such bounds.
    """

    max_documents: int = 3000
    max_chars: int = 8_000_000
    max_text_chars: int = 200_000
    hidden: int = 8
    embedding: int = 4
    steps: int = 200
    clean_per_step: int = 20
    toxic_per_step: int = 10
    rate: float = 0.04
    embedding_rate: float = 0.5
    word_dropout: float = 0.3
    folds: int = 8
    seed: int = 0


class Embeddings:
    """A vector for each word and character trigram, by 16 bits of its hash. A spelling is the mean of its trigrams."""

    def __init__(self, size: int):
        self.words, self.grams = np.zeros((2, 2**16, size), np.float32)

    def of(self, rows: "EmbeddingRows") -> np.ndarray:
        lengths = np.diff(rows.offsets)
        spellings = np.zeros_like(self.words[rows.words])
        spelled = np.flatnonzero(lengths)
        summed = np.add.reduceat(
            self.grams.take(rows.grams, axis=0), rows.offsets[spelled]
        )
        spellings[spelled] = summed / lengths[spelled, None]
        return np.hstack([self.words[rows.words], spellings])

    def move(self, rows: "EmbeddingRows", change: np.ndarray) -> None:
        """Take a step of plain gradient descent, under which rare words, unlike with Adam, hardly move."""
        (of_words, of_spellings), lengths = np.hsplit(change, 2), np.diff(rows.offsets)
        np.add.at(self.words, rows.words, of_words)
        np.add.at(
            self.grams,
            rows.grams,
            np.repeat(of_spellings / lengths.clip(1)[:, None], lengths, axis=0),
        )


@dataclass(frozen=True)
class EmbeddingRows:
    """Where some words, and the trigrams of each from its offset on, are found in the embeddings."""

    words: np.ndarray
    grams: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, spellings: Spellings) -> "EmbeddingRows":
        grams = np.concatenate(
            [
                top_bits(hashes, 16).astype(np.uint16)
                for hashes, _ in spellings.grams(EMBEDDED_GRAM)
            ]
        )
        offsets = lengths_to_offsets(
            np.maximum(np.diff(spellings.offsets) - EMBEDDED_GRAM + 1, 0)
        )
        return cls(top_bits(spellings.hashes, 16), grams, offsets)

    def take(self, words: np.ndarray) -> "EmbeddingRows":
        lengths = self.offsets[words + 1] - self.offsets[words]
        return EmbeddingRows(
            self.words[words],
            self.grams[ranges(self.offsets[words], lengths)],
            lengths_to_offsets(lengths),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """Everything needed for scoring: about 6 MB, however much it was trained on."""

    evidence: Evidence
    embeddings: Embeddings
    weights: Weights
    pooling: np.ndarray

    def score(self, raw_texts: pa.Array) -> dict[str, np.ndarray]:
        """Each text's ``score``, its ``n_windows``, and the ``peak_word`` at which the most toxic of them starts.

        A text without words has no windows and scores 0.
        """
        texts = Texts.of(raw_texts)
        starts, ends, counts = texts.window_bounds(np.arange(len(raw_texts)))
        scores = np.zeros(len(counts))
        peak_words = np.zeros(len(counts), np.int64)
        if len(starts):
            embedded = self.embeddings.of(EmbeddingRows.of(texts.spellings))
            vectors = np.hstack([self.evidence.on(texts.spellings), embedded])
            vectors = np.vstack([vectors, np.zeros_like(vectors[:1])])
            logits = np.empty(len(starts))
            for first in range(0, len(starts), _WINDOWS_AT_ONCE):
                some = slice(first, first + _WINDOWS_AT_ONCE)
                words, is_word = texts.window_words(starts[some], ends[some])
                logits[some] = ForwardPass(
                    self.weights,
                    vectors.take(np.where(is_word, words, -1), axis=0),
                    is_word,
                ).logits
            peaks = peak_windows(logits, counts)
            has_words = counts > 0
            scores[has_words] = sigmoid(pooling_features(logits, counts) @ self.pooling)
            peak_words[has_words] = starts[peaks] - texts.words.offsets[:-1][has_words]
        return {"score": scores, "n_windows": counts, "peak_word": peak_words}


def fit(
    raw_texts: pa.Array,
    labels: np.ndarray,
    odds: float,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Learn from texts labelled 0 or 1, drawn from labels among which 1 has these ``odds``. Repeatable.

    A label says that some window is toxic, not which. So each step scores all windows of a few documents and learns
    from the highest of each. A document's evidence is counted from the other folds only, so the network trusts it
    no more than it should on new text. The pooling of windows is fitted last. Unless both classes have a text with
    words, nothing can be learned, and all texts with words score near the one label there is, or near 0.
    """
    random = np.random.default_rng(training.seed)
    distinct = _dedup_similar_texts(raw_texts)
    texts, labels = Texts.of(raw_texts.take(distinct)), labels[distinct]
    pa.default_memory_pool().release_unused()
    clean, toxic = (
        np.flatnonzero((labels == label) & (np.diff(texts.words.offsets) > 0))
        for label in (0, 1)
    )
    folds = labels.argsort(kind="stable").argsort() % training.folds

    counts = _document_counts(texts, labels, folds, training.folds)
    sightings = Sightings.of(
        texts.spellings, total := counts.sum(axis=0, dtype=np.int32)
    )
    weights = init_weights(
        NUM_EVIDENCE_FEATURES + 2 * training.embedding,
        training.hidden,
        random,
        NUM_EVIDENCE_FEATURES,
    )
    model = ToxicityModel(
        sightings.evidence(total),
        Embeddings(training.embedding),
        weights,
        np.array(MAX_POOLING_WEIGHTS),
    )
    if not len(clean) or not len(toxic):
        weights["output"][:], weights["offset"][:] = 0, 5 if len(toxic) else -5
        return model

    unseen_evidence = np.empty(
        (training.folds, total.shape[1], NUM_EVIDENCE_FEATURES), np.float16
    )
    for fold, own in enumerate(counts):
        unseen_evidence[fold] = sightings.evidence(total - own).on(texts.spellings)
    rows = EmbeddingRows.of(texts.spellings)
    optimiser = Adam(weights)

    def windows_of(batch: np.ndarray) -> tuple[np.ndarray, ...]:
        starts, ends, windows = texts.window_bounds(batch)
        words, is_word = texts.window_words(starts, ends)
        present, position = np.unique(words, return_inverse=True)
        embedded = model.embeddings.of(rows.take(present)).take(position, axis=0)
        inputs = (
            np.dstack(
                [unseen_evidence[np.repeat(folds[batch], windows), words], embedded]
            )
            * is_word[..., None]
        )
        return inputs, words, is_word, windows

    def summary_of(batch: np.ndarray) -> np.ndarray:
        inputs, _, is_word, windows = windows_of(batch)
        return pooling_features(ForwardPass(weights, inputs, is_word).logits, windows)

    for step in range(training.steps):
        batch = np.append(
            random.choice(clean, training.clean_per_step),
            random.choice(toxic, training.toxic_per_step),
        )
        inputs, words, is_word, windows = windows_of(batch)
        peaks = peak_windows(ForwardPass(weights, inputs, is_word).logits, windows)
        words, is_word = words[:, peaks], is_word[:, peaks]
        shown = inputs[:, peaks]
        # Hiding the evidence on whole words teaches the network to go by their characters too.
        shown[:, random.random(len(batch)) < training.word_dropout, :2] = 0
        highest = ForwardPass(weights, shown, is_word, learning=True)
        errors = (sigmoid(highest.logits) - labels[batch]) / len(batch)
        by_weight, by_inputs = highest.gradients(errors.astype(np.float32))

        cooling = min(1.0, 2 * (1 - step / training.steps))
        optimiser.update(by_weight, cooling * training.rate)
        change = (
            -cooling
            * training.embedding_rate
            * by_inputs[is_word][:, NUM_EVIDENCE_FEATURES:]
        )
        model.embeddings.move(rows.take(words[is_word]), change)
    # The steps saw toxic documents more often than they occur.
    weights["offset"] += np.log(
        odds * training.clean_per_step / training.toxic_per_step
    )

    known = np.append(clean, toxic)
    summaries = map(
        summary_of, np.split(known, range(_TEXTS_AT_ONCE, len(known), _TEXTS_AT_ONCE))
    )
    model.pooling[:] = fit_pooling(np.vstack(list(summaries)), labels[known], odds)
    return model


def _dedup_similar_texts(texts: pa.Array) -> np.ndarray:
    """The texts with words, less those that share most of their eight least shingles with earlier ones.

    Many copies of one toxic text would make all its rare words look toxic.
    """
    seen, kept = set(), []
    slices = bounded_slices([pa.record_batch({"text": texts})])
    for row, shingles in enumerate(
        shingles for some in slices for shingles in shingle_sets(some["text"], 5)
    ):
        least = shingles[:8].tolist()
        if least and 2 * len(seen.intersection(least)) <= len(least):
            kept.append(row)
        seen.update(least)
    return np.array(kept, np.int64)


def _document_counts(
    texts: Texts, labels: np.ndarray, folds: np.ndarray, fold_count: int
) -> np.ndarray:
    """For each fold and class, the number of documents that have each word."""
    counts = np.zeros((fold_count, 2, len(texts.words.vocabulary)), np.int32)
    for fold, label, words in zip(
        folds, labels, np.split(texts.words.ids, texts.words.offsets[1:-1])
    ):
        counts[fold, label, words] += 1
    return counts
