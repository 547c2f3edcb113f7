"""Tokenise and dictionary-encode Arrow text batches, so tasks process each distinct word once and then use its id."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

SLICE_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` consists of ``vocabulary[ids[offsets[i] : offsets[i + 1]]]``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, word_lists: pa.ListArray) -> "Words":
        encoded = word_lists.flatten().dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(pc.list_value_length(word_lists).to_numpy()),
        )

    @classmethod
    def split(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace, dropping empty tokens. A null text has no words."""
        tokens = cls.of(pc.ascii_split_whitespace(texts.fill_null("")))
        empty_indices = np.flatnonzero(
            tokens.ids == pc.index(tokens.vocabulary, "").as_py()
        )
        offsets = tokens.offsets - np.searchsorted(empty_indices, tokens.offsets)
        return cls(tokens.vocabulary, np.delete(tokens.ids, empty_indices), offsets)

    def sum_by_text(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values``, which holds one integer per vocabulary entry, over the words of each text."""
        return np.diff(lengths_to_offsets(values[self.ids])[self.offsets])


def bounded_slices(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with at most ``max_bytes`` of ``text``, not counting each slice's last row."""
    for batch in batches:
        byte_offsets = lengths_to_offsets(
            pc.binary_length(batch["text"]).fill_null(0).to_numpy()
        )[:-1]
        _, starts, counts = np.unique(
            byte_offsets // max_bytes, return_index=True, return_counts=True
        )
        yield from (batch.slice(start, count) for start, count in zip(starts, counts))


def hash_words(words: pa.Array) -> np.ndarray:
    word_bytes = words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to each 64-bit value."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])
