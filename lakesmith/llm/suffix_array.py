"""Suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007), in NumPy."""

import numpy as np

from lakesmith.llm.arrays import is_run_start

Q_GRAM_BYTES = 8


def compute_q_grams(text: bytes) -> np.ndarray:
    """Return the 8-byte q-gram at each position as a big-endian integer, zero-padded at the end."""
    padded = text + bytes(Q_GRAM_BYTES)
    return np.ndarray(len(text), ">u8", padded, strides=(1,)).astype(np.uint64)


def build_suffix_array(
    q_grams: np.ndarray, depth: int, batch_size: int = 1 << 15
) -> np.ndarray:
    """Build a suffix array from the output of `compute_q_grams`, sorted by at least `depth` bytes.

    Suffixes are first bucketed by q-gram, and each holds a pointer to the first slot of its bucket.
    A bucket whose suffixes share an `offset`-byte prefix is sorted by the pointers of the suffixes
    `offset` bytes ahead, and split where those differ. The pointers are updated after every batch
    of buckets, so later batches sort by the refined values. The sub-buckets are then refined
    recursively at twice the offset. Suffixes shorter than `depth` sort as if zero-padded.
    """
    size = len(q_grams)
    suffixes = np.argsort(q_grams)
    pointers = np.zeros(size + 1, np.int64)

    def split_buckets(slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Assign sorted slots to one bucket per key and return those in non-singleton buckets."""
        is_first = is_run_start(keys)
        pointers[suffixes[slots]] = np.maximum.accumulate(
            np.where(is_first, slots + 1, 0)
        )
        return slots[~(is_first & np.append(is_first[1:], True))]

    def refine_buckets(slots: np.ndarray, offset: int) -> None:
        if offset >= depth or not len(slots):
            return
        buckets = pointers[suffixes[slots]]
        boundaries = np.unique(
            np.searchsorted(buckets, buckets[batch_size::batch_size])
        )
        unsorted = []
        for batch in np.split(slots, boundaries[boundaries > 0]):
            members = suffixes[batch]
            keys = (
                pointers[members] * (size + 1)
                + pointers[np.minimum(members + offset, size)]
            )
            order = np.argsort(keys, kind="stable")
            suffixes[batch] = members[order]
            unsorted.append(split_buckets(batch, keys[order]))
        refine_buckets(np.concatenate(unsorted), 2 * offset)

    if size:
        refine_buckets(split_buckets(np.arange(size), q_grams[suffixes]), Q_GRAM_BYTES)
    return suffixes


def shares_prefix_with_previous(
    q_grams: np.ndarray, suffixes: np.ndarray, length: int
) -> np.ndarray:
    """Return a mask of the suffixes that share a `length`-byte prefix with the previous entry."""
    matching = np.arange(1, len(suffixes))
    unused_bits = np.uint64(8 * max(0, Q_GRAM_BYTES - length))
    last_offset = max(0, length - Q_GRAM_BYTES)
    for offset in (last_offset, *range(0, last_offset, Q_GRAM_BYTES)):
        difference = (
            q_grams[suffixes[matching] + offset]
            ^ q_grams[suffixes[matching - 1] + offset]
        )
        matching = matching[difference >> unused_bits == 0]
    mask = np.zeros(len(suffixes), bool)
    mask[matching] = True
    return mask
