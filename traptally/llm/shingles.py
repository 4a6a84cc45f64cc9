"""Word shingles of whole texts as sets of 64-bit hashes, computed on bytes with numpy."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from traptally.llm.textblocks import BLOCK_BYTES, IS_SPACE

_BASE = 0x5851F42D4C957F2D


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit numbers over all their bits."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=4)
def powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The powers 0 to ``size`` of an odd base modulo 2**64, and their inverses."""
    up, down = np.full(size + 1, base, np.uint64), np.full(size + 1, pow(base, -1, 2**64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@lru_cache(maxsize=4)
def byte_values(seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def word_hashes(data: np.ndarray) -> np.ndarray:
    """One hash for each run of bytes without ASCII white space, in order."""
    if not len(data):
        return np.zeros(0, np.uint64)
    wordy = ~IS_SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate([[False], wordy, [False]])))
    starts, ends = edge[::2], edge[1::2]
    size = max(BLOCK_BYTES, 1 << int(len(data)).bit_length())
    up, down = powers(_BASE, size)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(byte_values(1)[data] * up[:len(data)], dtype=np.uint64)])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: bytes | np.ndarray, words: int = 5) -> np.ndarray:
    """The sorted distinct hashes of all runs of ``words`` words.

    A text with fewer words has one shingle, made of all of them; one without
    words has none. Long texts are hashed in pieces that end at white space.
    """
    data = np.frombuffer(text, np.uint8) if isinstance(text, bytes) else text
    found, at = [], 0
    while at < len(data):
        end = min(at + BLOCK_BYTES, len(data))
        if end < len(data):
            gaps = np.flatnonzero(IS_SPACE[data[at:end]])
            if len(gaps):
                end = at + int(gaps[-1]) + 1
            else:  # one word longer than a block
                later = np.flatnonzero(IS_SPACE[data[end:]])
                end = end + int(later[0]) + 1 if len(later) else len(data)
        found.append(word_hashes(data[at:end]))
        at = end
    hashes = np.concatenate(found) if found else np.zeros(0, np.uint64)
    if not len(hashes):
        return hashes
    width = min(words, len(hashes))
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        total = total * np.uint64(_BASE) + hashes[k:k + len(total)]
    return np.unique(mix(total))
