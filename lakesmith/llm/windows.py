"""Sliding windows over the words or bytes of a text, and their minimizer seeds.

A window's seed is its minimizer: the smallest hash of the k-grams inside it. Equal windows have
equal seeds, and adjacent windows usually share one, so a text has few seeds.
"""

import re
import zlib
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, lit, octet_length, split

from lakesmith.llm.documents import WORD_PATTERN, word_count

_WORD_REGEX = re.compile(WORD_PATTERN.encode())
_WINDOWS_PER_BATCH = 1 << 15
# 2^64 divided by the golden ratio, the usual odd multiplier for hashing.
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class SlidingWindows(ABC):
    """Sliding windows of `size` consecutive units. Subclasses define the unit.

    Seeds are integers in the range [0, `seed_range`).
    """

    size: int
    seed_range: int = 2**63

    def __post_init__(self):
        if self.size < 1:
            raise ValueError("a window has at least one unit")

    @abstractmethod
    def units(self, text: bytes) -> Sequence:
        """Split a text into units."""

    @abstractmethod
    def codes(self, units: Sequence) -> np.ndarray:
        """Map each unit to an integer code. Equal units get equal codes."""

    @abstractmethod
    def joined(self, units: Sequence) -> bytes:
        """Join units into a byte string that uniquely identifies the sequence."""

    @abstractmethod
    def unit_offsets(self, text: bytes) -> Sequence[int]:
        """Return the starting byte offset of each unit, followed by the length of the text."""

    @abstractmethod
    def unit_count(self, text: Column) -> Column:
        """Return the number of units in a text."""

    @abstractmethod
    def window_at(self, joined: Column, offset: Column) -> Column:
        """Extract the window that starts `offset` units into a `joined` string."""

    def seed_runs(self, units: Sequence) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset and seed of each run of windows sharing a seed occurrence.

        Two equal windows are never in the same run, and a run has at most `size` windows.
        """
        # Shorter k-grams produce fewer seeds, but more matches between otherwise different texts.
        seed_size = max(1, self.size * 2 // 5)
        starts = [np.empty(0, np.int64)]
        seeds = [np.empty(0, np.uint64)]
        for offset in range(0, len(units) - self.size + 1, _WINDOWS_PER_BATCH):
            codes = self.codes(
                units[offset : offset + _WINDOWS_PER_BATCH + self.size - 1]
            )
            hashes = _sliding_reduce(codes, seed_size, _combine_hashes) * np.uint64(
                _HASH_MULTIPLIER
            )
            minimizers = _sliding_reduce(
                hashes, self.size - seed_size + 1, lambda a, b, _: np.minimum(a, b)
            )
            is_new_run = np.ones(len(minimizers), bool)
            is_new_run[1:] = (minimizers[1:] != minimizers[:-1]) | (
                hashes[: len(minimizers) - 1] == minimizers[:-1]
            )
            run_starts = np.flatnonzero(is_new_run)
            starts.append(run_starts + offset)
            seeds.append(minimizers[run_starts] % np.uint64(self.seed_range))
        return np.concatenate(starts), np.concatenate(seeds).view(np.int64)


class ByteWindows(SlidingWindows):
    """Sliding windows over the bytes of a text."""

    def units(self, text: bytes) -> bytes:
        return text

    def codes(self, units: bytes) -> np.ndarray:
        return np.frombuffer(units, np.uint8).astype(np.uint64)

    def joined(self, units: bytes) -> bytes:
        return units

    def unit_offsets(self, text: bytes) -> Sequence[int]:
        return range(len(text) + 1)

    def unit_count(self, text: Column) -> Column:
        return octet_length(text).cast("long")

    def window_at(self, joined: Column, offset: Column) -> Column:
        return joined.substr(offset + 1, lit(self.size))


class WordWindows(SlidingWindows):
    """Sliding windows over the words of a text, ignoring differences in whitespace."""

    def units(self, text: bytes) -> list[bytes]:
        return text.split()

    def codes(self, units: list[bytes]) -> np.ndarray:
        return np.fromiter(map(zlib.crc32, units), np.uint64, len(units))

    def joined(self, units: list[bytes]) -> bytes:
        return b" ".join(units)

    def unit_offsets(self, text: bytes) -> Sequence[int]:
        return [*(word.start() for word in _WORD_REGEX.finditer(text)), len(text)]

    def unit_count(self, text: Column) -> Column:
        return word_count(text)

    def window_at(self, joined: Column, offset: Column) -> Column:
        words = F.slice(split(joined.cast("string"), " "), offset + 1, self.size)
        return array_join(words, " ")


def _sliding_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of `width` values, doubling the covered width at each step."""
    covered = 1
    while covered < width:
        shift = min(covered, width - covered)
        values = combine(values[:-shift], values[shift:], shift)
        covered += shift
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
    return left * np.uint64(pow(_HASH_MULTIPLIER, shift, 2**64)) + right
