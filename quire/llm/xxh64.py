"""XXH64 of many byte ranges of one buffer at once."""

from __future__ import annotations

import numpy as np
import xxhash

P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5,
))
LONGEST = 256


def _turn(x: np.ndarray, by: int) -> np.ndarray:
    return (x << np.uint64(by)) | (x >> np.uint64(64 - by))


def _round(state: np.ndarray, lane: np.ndarray) -> np.ndarray:
    return _turn(state + lane * P2, 31) * P1


def hash_ranges(data: bytes, start: np.ndarray, end: np.ndarray, seed: int) -> np.ndarray:
    """Hashes of data[start:end] for each pair; ranges of one length are hashed together."""
    padded = data + bytes(8)
    eight = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    four = np.ndarray(len(data) + 5, "<u4", padded, strides=(1,))
    one = np.frombuffer(padded, np.uint8)
    size = end - start
    order = np.argsort(size, kind="stable")
    borders = np.flatnonzero(np.diff(size[order])) + 1
    out = np.empty(len(start), np.uint64)
    with np.errstate(over="ignore"):
        for own in np.split(order, borders):
            if not len(own):
                continue
            n = int(size[own[0]])
            if n > LONGEST:
                out[own] = [xxhash.xxh64_intdigest(data[a : a + n], seed) for a in start[own].tolist()]
            else:
                out[own] = _hash(eight, four, one, start[own], n, np.uint64(seed))
    return out


def _hash(eight: np.ndarray, four: np.ndarray, one: np.ndarray, at: np.ndarray, n: int, seed: np.uint64) -> np.ndarray:
    done = 0
    if n >= 32:
        states = [np.full(len(at), s) for s in (seed + P1 + P2, seed + P2, seed, seed - P1)]
        while done + 32 <= n:
            states = [_round(s, eight[at + (done + 8 * i)]) for i, s in enumerate(states)]
            done += 32
        h = sum((_turn(s, by) for s, by in zip(states[1:], (7, 12, 18), strict=True)), _turn(states[0], 1))
        for s in states:
            h = (h ^ _round(np.uint64(0), s)) * P1 + P4
    else:
        h = np.full(len(at), seed + P5)
    h = h + np.uint64(n)
    while done + 8 <= n:
        h = _turn(h ^ _round(np.uint64(0), eight[at + done]), 27) * P1 + P4
        done += 8
    if done + 4 <= n:
        h = _turn(h ^ (four[at + done].astype(np.uint64) * P1), 23) * P2 + P3
        done += 4
    while done < n:
        h = _turn(h ^ (one[at + done].astype(np.uint64) * P5), 11) * P1
        done += 1
    h = (h ^ (h >> np.uint64(33))) * P2
    h = (h ^ (h >> np.uint64(29))) * P3
    return h ^ (h >> np.uint64(32))
