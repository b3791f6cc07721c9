"""Word shingles of many texts at once, as 64-bit hashes, with numpy."""

from __future__ import annotations

import numpy as np

_ODD = np.uint64(0x9E3779B97F4A7C15)
_BASE = np.uint64(0x2545F4914F6CDD1D)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of ``x`` over all 64 bits."""
    x = (x ^ (x >> np.uint64(32))) * _ODD
    x = (x ^ (x >> np.uint64(29))) * _BASE
    return x ^ (x >> np.uint64(32))


def shingle_sets(texts: list[str | None], width: int = 4) -> list[np.ndarray]:
    """The sorted distinct ``width``-word shingles of each text.

    Words are runs without ASCII white space, with A-Z in lower case. A text
    with fewer words has its whole sequence as one shingle; one without words
    has none.
    """
    blobs = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
    data = np.frombuffer(b" " + b" ".join(blobs) + b" ", dtype=np.uint8)
    space = _SPACE[data]
    edges = np.flatnonzero(space[1:] != space[:-1]) + 1
    begins, ends = edges[::2], edges[1::2]
    power = np.full(len(data), _BASE)
    power[0] = 1
    inverse = np.full(len(data), _BASE_INVERSE)
    inverse[0] = 1
    with np.errstate(over="ignore"):
        letters = mix(np.arange(1, 257, dtype=np.uint64))[_LOWER[data]]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(letters * np.cumprod(power))])
        words = mix((total[ends] - total[begins]) * np.cumprod(inverse)[begins] + _ODD)
        factors = mix(np.arange(1001, 1001 + width, dtype=np.uint64)) | np.uint64(1)
        runs = np.zeros(max(0, len(words) - width + 1), np.uint64)
        for k in range(width):
            runs += words[k:len(words) - width + 1 + k] * factors[k] if len(runs) else 0
        runs = mix(runs)
        starts = np.cumsum([0] + [len(b) + 1 for b in blobs])
        bounds = np.searchsorted(begins, starts)
        out = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a >= width:
                out.append(np.unique(runs[a:b - width + 1]))
            elif b > a:
                out.append(mix(np.sum(words[a:b] * factors[:b - a], keepdims=True) + np.uint64(b - a)))
            else:
                out.append(np.zeros(0, np.uint64))
    return out
