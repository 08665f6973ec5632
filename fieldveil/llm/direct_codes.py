"""Directly addressable codes: a compact sequence of numbers, each of which can be read by its position.

A number is cut into bytes.  Level 0 holds the lowest byte of every number and a
bitmap that tells which numbers go on; level 1 holds the next byte of those only,
and so forth.  A directory with the count of set bits before every 512th bit
leads from a position on one level to the position on the next, so any number is
found without decoding others.
"""

from __future__ import annotations

import numpy as np

DIRECTORY_BITS = 512
_HEADER = np.dtype("<u8")


def encode(numbers: np.ndarray) -> bytes:
    """Codes of non-negative numbers."""
    rest, parts, sizes = np.asarray(numbers, np.uint64), [], []
    while True:
        more = rest > 255
        bits = np.packbits(more, bitorder="little")
        counts = np.add.reduceat(more, np.arange(0, len(more), DIRECTORY_BITS), dtype=np.uint64) if len(more) else more
        directory = np.cumsum(np.append(np.uint64(0), counts)).astype("<u4")
        parts += [(rest & np.uint64(255)).astype(np.uint8).tobytes(), bits.tobytes(), directory.tobytes()]
        sizes.append(len(rest))
        if not more.any():
            return np.array([len(sizes), *sizes], _HEADER).tobytes() + b"".join(parts)
        rest = rest[more] >> np.uint64(8)


class DirectCodes:
    """Read access to encoded numbers."""

    def __init__(self, data: bytes):
        levels = int(np.frombuffer(data, _HEADER, 1)[0])
        sizes = np.frombuffer(data, _HEADER, levels, _HEADER.itemsize).tolist()
        at, self.levels = _HEADER.itemsize * (levels + 1), []
        for size in sizes:
            level = []
            for kind, count in ((np.uint8, size), (np.uint8, -(-size // 8)), ("<u4", -(-size // DIRECTORY_BITS) + 1)):
                level.append(np.frombuffer(data, kind, count, at))
                at += level[-1].nbytes
            self.levels.append(tuple(level))

    def __len__(self) -> int:
        return len(self.levels[0][0])

    def _rank(self, level: int, position: int) -> int:
        """Numbers before `position` that go on to the next level."""
        _, bits, directory = self.levels[level]
        block = position // DIRECTORY_BITS
        inside = np.unpackbits(bits[block * DIRECTORY_BITS // 8:-(-position // 8)], bitorder="little")
        return int(directory[block]) + int(inside[:position - block * DIRECTORY_BITS].sum())

    def slice(self, start: int, end: int) -> np.ndarray:
        """Numbers `start` to `end`, the end exclusive."""
        numbers, where = np.zeros(max(end - start, 0), np.uint32), np.arange(max(end - start, 0))
        for level, (low, bits, _) in enumerate(self.levels):
            if end <= start:
                break
            numbers[where] |= low[start:end].astype(np.uint32) << np.uint32(8 * level)
            first = start // 8
            more = np.unpackbits(bits[first:-(-end // 8)], bitorder="little")[start - 8 * first:end - 8 * first] != 0
            where = where[more]
            if len(where):
                start = self._rank(level, start)
            else:
                break
            end = start + len(where)
        return numbers

    def __getitem__(self, position: int) -> int:
        return int(self.slice(position, position + 1)[0])
