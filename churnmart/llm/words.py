"""Words of many texts at once, as 64-bit codes.

A word's code is a sum over its bytes of (byte + 1) times a fixed random factor
for the position (multilinear hashing): any two different words share a code
with a probability under 2**-56, whatever they are.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

WHITE_SPACE = b" \t\n\v\f\r"
STEP = 1 << 20


class Words(NamedTuple):
    codes: np.ndarray  # uint64, one per word
    start: np.ndarray  # byte offsets in the buffer
    end: np.ndarray
    prefixes: list[np.ndarray]  # codes of the words' first bytes, for each length asked for


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit value scrambled so that each bit depends on all bits."""
    x = x.astype(np.uint64)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(33))


_FACTORS = mix(np.arange(1, 4097, dtype=np.uint64))


def _factors(longest: int) -> np.ndarray:
    return _FACTORS if longest <= len(_FACTORS) else mix(np.arange(1, longest + 1, dtype=np.uint64))


def byte_table(separators: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(separators)] = True
    return table


_SPACES = byte_table(WHITE_SPACE)


def split(buffer: bytes, separator: np.ndarray = _SPACES, prefixes: tuple[int, ...] = ()) -> Words:
    """The words of a buffer: its longest runs of bytes that are no separators.

    Works through the buffer in steps that end between words, so that memory
    follows the number of words and not the bytes.
    """
    whole = np.frombuffer(buffer, np.uint8)
    codes, starts, ends, heads = [], [], [], [[] for _ in prefixes]
    at = 0
    while at < len(whole):
        stop, reach = at + STEP, STEP
        while stop < len(whole) and not separator[whole[stop - 1]]:
            gaps = np.flatnonzero(separator[whole[at:stop]])
            if len(gaps):
                stop = at + int(gaps[-1]) + 1
            else:
                reach *= 2
                stop = at + reach
        part = whole[at:stop]
        inside = ~separator[part]
        edges = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False]))))
        start, end = edges[::2], edges[1::2]
        if len(start):
            size = end - start
            first = np.cumsum(size) - size
            position = np.arange(int(size.sum())) - np.repeat(first, size)
            value = _factors(int(size.max()))[position] * (part[inside].astype(np.uint64) + np.uint64(1))
            codes.append(np.add.reduceat(value, first))
            starts.append(start + at)
            ends.append(end + at)
            for head, length in zip(heads, prefixes, strict=True):
                head.append(np.add.reduceat(np.where(position < length, value, np.uint64(0)), first))
        at = stop
    join = lambda parts, kind: np.concatenate(parts) if parts else np.zeros(0, kind)
    return Words(join(codes, np.uint64), join(starts, np.int64), join(ends, np.int64), [join(h, np.uint64) for h in heads])


def of_texts(texts: list[bytes | None], separator: np.ndarray = _SPACES, prefixes: tuple[int, ...] = ()) -> tuple[Words, np.ndarray]:
    """The words of several texts, and for each text and the end the index of its first word."""
    parts = [t or b"" for t in texts]
    words = split(b"\n".join(parts), separator, prefixes)
    offsets = np.cumsum([0] + [len(p) + 1 for p in parts])
    return words, np.searchsorted(words.start, offsets)


def windows(codes: np.ndarray, width: int, seed: int) -> np.ndarray:
    """A code for each run of ``width`` consecutive words, again by multilinear hashing."""
    if len(codes) < width:
        return np.zeros(0, np.uint64)
    mixed = mix(codes + np.uint64(seed))
    factors = mix(np.arange(1, width + 1, dtype=np.uint64) + np.uint64(seed)) | np.uint64(1)
    total = np.zeros(len(codes) - width + 1, np.uint64)
    for j in range(width):
        total += mixed[j : len(mixed) - width + 1 + j] * factors[j]
    return total
