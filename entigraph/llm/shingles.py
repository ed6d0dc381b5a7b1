"""Sets of word shingles as 64-bit hashes, computed for many texts at once."""

from __future__ import annotations

import numpy as np

WORDS = 5
_MASK = np.uint64(0xFFFFFFFFFFFFFFFF)
_ODD = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter the bits of 64-bit values, one to one."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE = mix(np.arange(1, 257, dtype=np.uint64) * _ODD)


def _inverse(odd: int) -> np.uint64:
    return np.uint64(pow(odd, -1, 2**64))


def powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2^64."""
    up, down = np.full(count, _ODD), np.full(count, _inverse(int(_ODD)))
    up[:1] = down[:1] = 1
    return np.cumprod(up), np.cumprod(down)


def shingle_sets(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(text number, hash) of each text's distinct shingles, by text and hash.

    Words stand between ASCII white space, with A-Z in lower case.  A text with fewer words than
    a shingle has one shingle of all its words; a text without words has none.
    """
    raw = [t.encode().lower() for t in texts]
    data = np.frombuffer(b" ".join([*raw, b""]), np.uint8)
    sizes = np.fromiter(map(len, raw), np.int64, len(raw))
    space = _SPACE[data]
    edge = np.flatnonzero(np.diff(np.concatenate([[True], space, [True]])))
    first, last = edge[::2], edge[1::2]
    up, down = powers(len(data) + 1)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE[data] * up[:-1])])
    word = mix((sums[last] - sums[first]) * down[first])
    owner = np.searchsorted(np.cumsum(sizes + 1), first, side="right")
    count = np.bincount(owner, minlength=len(texts))
    total = np.zeros(len(word), np.uint64)
    padded, owners = np.concatenate([word, np.zeros(WORDS, np.uint64)]), np.concatenate([owner, np.full(WORDS, -1)])
    for k in range(WORDS):
        same = owners[k : k + len(word)] == owner
        total += np.where(same, padded[k : k + len(word)] * powers(WORDS + 2)[0][k + 1], np.uint64(0))
    place = np.arange(len(word)) - (np.cumsum(count) - count)[owner]
    start = place <= np.maximum(count[owner] - WORDS, 0)
    owner, hashed = owner[start], mix(total[start])
    order = np.argsort(hashed)
    order = order[np.argsort(owner[order].astype(np.min_scalar_type(len(texts))), kind="stable")]
    owner, hashed = owner[order], hashed[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashed[1:] != hashed[:-1])
    return owner[new], hashed[new]
