"""Byte-pair encoding (BPE) merges within a single pre-token."""

import base64
from array import array
from collections.abc import Iterable, Mapping
from heapq import heapify, heappop, heappush

import numpy as np

# The size at which the cache of encoded pieces is cleared, and the estimated overhead per entry.
_CACHE_BYTES = 64 << 20
_ENTRY_BYTES = 150


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """Parse a `.tiktoken` file, which has one Base64-encoded token and its rank per line."""
    fields = rank_file.split()
    return dict(
        zip(map(base64.b64decode, fields[::2]), map(int, fields[1::2]), strict=True)
    )


class PieceEncoder(dict):
    """Encodes pre-tokens and caches their token ids."""

    def __init__(self, rank_file: bytes):
        super().__init__()
        self._ranks = parse_ranks(rank_file)
        self._held = 0

    def encode(self, pieces: Iterable[str]) -> np.ndarray:
        """Encode each piece independently and return the concatenated token ids."""
        return np.frombuffer(b"".join(map(self.__getitem__, pieces)), np.int32)

    def __missing__(self, piece: str) -> bytes:
        if self._held > _CACHE_BYTES:
            self.clear()
            self._held = 0
        ids = self[piece] = array(
            "i", merge_pairs(piece.encode(), self._ranks)
        ).tobytes()
        self._held += _ENTRY_BYTES + len(piece) + len(ids)
        return ids


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Merge the lowest-ranked adjacent pair, leftmost first, until no pair forms a token.

    Candidate merges are kept in a heap to avoid quadratic time on very long pieces.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # Indexed by a part's start offset: its end offset (0 once merged) and the previous part's start.
    ends = [*range(1, size + 1), 0]
    prev_starts = [*range(-1, size)]
    merge_heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(piece[start : start + 2])) is not None
    ]
    heapify(merge_heap)
    while merge_heap:
        _, start, stop = heappop(merge_heap)
        middle = ends[start]
        if not middle or ends[middle] != stop:
            continue
        ends[start], ends[middle], prev_starts[stop] = stop, 0, start
        if start and (rank := get_rank(piece[prev_starts[start] : stop])) is not None:
            heappush(merge_heap, (rank, prev_starts[start], stop))
        if stop < size and (rank := get_rank(piece[start : ends[stop]])) is not None:
            heappush(merge_heap, (rank, start, ends[stop]))
    return [ranks[piece[start:stop]] for start, stop in enumerate(ends) if stop]
