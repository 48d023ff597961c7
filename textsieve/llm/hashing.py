"""Hashes of many spans of a text at once, from running sums over its bytes."""

from __future__ import annotations

import numpy as np

BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))


def odd_numbers(count: int, seed: int) -> np.ndarray:
    """The same arbitrary odd 64-bit numbers everywhere."""
    return np.random.Generator(np.random.PCG64(seed)).integers(0, 1 << 63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


BYTE_VALUES = odd_numbers(256, 0)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit numbers over all their bits."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
        return x ^ (x >> np.uint64(32))


def text_bytes(text: str | None) -> np.ndarray:
    """UTF-8 bytes of a text with A-Z lower-cased."""
    return np.frombuffer((text or "").encode("utf-8", "replace").lower(), dtype=np.uint8)


def runs_of(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of true values."""
    edges = np.flatnonzero(np.diff(np.r_[False, mask, False].astype(np.int8)))
    return edges[::2], edges[1::2]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of ``values[start:end]`` for each span; equal content gives equal hashes anywhere."""
    with np.errstate(over="ignore"):
        powers = np.cumprod(np.full(len(values), BASE, dtype=np.uint64))
        back = np.cumprod(np.full(len(values), INVERSE, dtype=np.uint64))
        sums = np.r_[np.uint64(0), np.cumsum(values * powers)]
        return mixed((sums[ends] - sums[starts]) * back[starts] + (ends - starts).astype(np.uint64))
