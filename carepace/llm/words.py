"""Vectorized text processing on flat NumPy arrays, avoiding Python loops over words or characters."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Character classes. Uncased letters are classified as SMALL (lowercase).
SMALL, CAPITAL, MARK, DIGIT, SYMBOL = range(5)

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def hash64(values: np.ndarray) -> np.ndarray:
    """Return a deterministic, platform-independent 64-bit hash of each integer."""
    mixed = values.astype(np.uint64, copy=False) + _INCREMENT
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    mixed ^= mixed >> np.uint64(31)
    return mixed


def prefix_sum(values: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the total."""
    sums = np.cumsum(values)
    return np.concatenate([np.zeros(1, sums.dtype), sums])


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored contiguously. Row ``i`` is ``values[starts[i]:starts[i + 1]]``."""

    values: np.ndarray
    starts: np.ndarray

    @classmethod
    def ranges(cls, starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Build one row of consecutive integers for each start and length."""
        offsets = prefix_sum(lengths)
        return cls(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths), offsets
        )

    def __len__(self) -> int:
        return len(self.starts) - 1

    def rows(self) -> list[np.ndarray]:
        return [
            self.values[start:end] for start, end in zip(self.starts, self.starts[1:])
        ]

    @cached_property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    @cached_property
    def positions(self) -> np.ndarray:
        """The index of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.starts[:-1], self.lengths)

    def having(self, values: np.ndarray) -> RaggedArray:
        return RaggedArray(values, self.starts)

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray(self.values[mask], prefix_sum(mask)[self.starts])

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights``, which has one entry per value, within each row."""
        if weights.dtype.kind == "f":
            return np.bincount(self.owners, weights, len(self))
        return np.diff(prefix_sum(weights)[self.starts])

    def hashes(self) -> np.ndarray:
        """Hash each row. The values must be code points or hashes."""
        return self.sums(
            hash64(
                self.values.astype(np.uint64)
                + (self.positions.astype(np.uint64) << np.uint64(32))
            )
        )

    def ngrams(self, width: int) -> RaggedArray:
        """Hash every n-gram of length ``width`` in each row. The values must already be hashes."""
        return self._sliding(width, lambda left, right: hash64(left) + right)

    def minima(self, width: int) -> RaggedArray:
        """Return the minimum of every sliding window of ``width`` values in each row."""
        return self._sliding(width, np.minimum)

    def _sliding(self, width: int, combine) -> RaggedArray:
        """Aggregate sliding windows by doubling their width, then drop those that cross a row boundary."""
        windows, current_width = self.values, 1
        while current_width < width:
            step = min(current_width, width - current_width)
            windows = combine(windows[:-step], windows[step:])
            current_width = current_width + step
        valid_starts = RaggedArray.ranges(
            self.starts[:-1], np.maximum(self.lengths - width + 1, 0)
        )
        return valid_starts.having(windows[valid_starts.values])


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts tokenized on ASCII whitespace. ``codes`` holds one row of ``vocabulary`` indices per text."""

    vocabulary: pa.Array
    codes: RaggedArray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = RaggedArray(
            encoded.indices.to_numpy(), prefix_sum(tokens.value_lengths().to_numpy())
        )
        is_word = pc.binary_length(encoded.dictionary).to_numpy() > 0
        return cls(
            encoded.dictionary,
            codes if is_word.all() else codes.where(is_word[codes.values]),
        )

    def each(self, vocab_values: np.ndarray) -> RaggedArray:
        """Map each token to its entry in ``vocab_values``, which has one value per vocabulary word."""
        return self.codes.having(vocab_values[self.codes.values])

    def hashes(self) -> RaggedArray:
        return self.each(code_points(self.vocabulary).hashes())

    def bare(self, max_char_class: int) -> RaggedArray:
        """Return the code points of each lowercased vocabulary word, dropping classes above ``max_char_class``."""
        characters = code_points(pc.utf8_lower(self.vocabulary))
        return characters.where(
            classify_characters(characters.values) <= max_char_class
        )


def code_points(strings: pa.Array) -> RaggedArray:
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(strings)], strings),
        pa.scalar("", strings.type),
    )
    points = np.frombuffer(joined[0].as_py().encode("utf-32-le"), np.uint32)
    return RaggedArray(points, prefix_sum(pc.utf8_length(strings).to_numpy()))


def classify_characters(points: np.ndarray) -> np.ndarray:
    counts = np.bincount(points)
    classes = np.zeros(len(counts), np.uint8)
    for point in np.flatnonzero(counts):
        category = unicodedata.category(chr(point))
        classes[point] = (
            CAPITAL
            if category == "Lu"
            else {"L": SMALL, "M": MARK, "N": DIGIT}.get(category[0], SYMBOL)
        )
    return classes[points]
