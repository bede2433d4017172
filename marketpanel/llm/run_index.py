"""A run-length compressed suffix index over one shard of text, and the long repeats it shows.

The Burrows-Wheeler transform of a repetitive text has few runs.  Only where a run begins is
the match between a suffix and its predecessor in suffix order compared byte by byte; these are
the sampled run ends.  From one sample to the next in text order, the match shortens by one byte
a step and its other occurrence moves along by one, so the samples state all match lengths.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start positions of all suffixes in sorted order; ``symbols`` must end in a unique value.

    Ranks by a prefix are refined by prefix doubling; suffixes whose rank is final drop out.
    """
    n = len(symbols)
    bits = int(symbols.max() + 1).bit_length()
    covered = min(n, 62 // bits)
    key = np.zeros(n, np.int64)
    for k in range(covered):
        key <<= bits
        key[: n - k] += symbols[k:] + 1
    active = np.argsort(key, kind="stable")
    order = active.copy()
    key = key[active]
    base = np.zeros(n, np.int64)
    rank = np.empty(n, np.int64)
    while True:
        # A rank is the slot of the first suffix that is equal so far.
        fresh = np.ones(len(active), bool)
        fresh[1:] = (key[1:] != key[:-1]) | (base[1:] != base[:-1])
        heads = np.flatnonzero(fresh)
        sizes = np.diff(np.append(heads, len(active)))
        slots = np.arange(len(active)) if len(active) == n else slot
        group = np.repeat(slots[heads], sizes)
        rank[active] = group
        order[slots] = active
        open_ = np.repeat(sizes > 1, sizes)
        if not open_.any():
            return order
        active, base, slot = active[open_], group[open_], slots[open_]
        after = active + covered
        key = np.where(after < n, rank[np.minimum(after, n - 1)] + 1, 0)
        again = np.lexsort((key, base)) if n >= 1 << 31 else np.argsort(base << 31 | key, kind="stable")
        active, key, base = active[again], key[again], base[again]
        covered *= 2


def common_prefix(words: np.ndarray, text: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the suffixes at ``left`` and ``right``, pair by pair."""
    length = np.zeros(len(left), np.int64)
    going = np.arange(len(left))
    while len(going):
        a, b = left[going] + length[going], right[going] + length[going]
        inside = np.maximum(a, b) < len(words)
        same = np.zeros(len(going), bool)
        same[inside] = words[a[inside]] == words[b[inside]]
        rest = going[~same]
        length[going[same]] += 8
        for _ in range(8):
            a, b = left[rest] + length[rest], right[rest] + length[rest]
            inside = np.maximum(a, b) < len(text)
            rest, a, b = rest[inside], a[inside], b[inside]
            rest = rest[text[a] == text[b]]
            length[rest] += 1
        going = going[same]
    return length


def long_repeats(pieces: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(piece, begin, end): where substrings of ``length`` bytes start that occur again in the pieces.

    ``[begin, end)`` are start positions within the piece.  No match crosses a piece.
    """
    sizes = np.array([len(x) + 1 for x in pieces])
    ends = np.cumsum(sizes)
    text = np.frombuffer(b"\xff".join(pieces) + b"\xff", np.uint8)
    symbols = text.astype(np.int64)
    symbols[ends - 1] = 256 + np.arange(len(pieces))  # each piece ends in a symbol of its own
    order = suffix_order(symbols)
    before = symbols[order - 1]  # the transform; the first suffix is preceded by the last symbol
    heads = np.flatnonzero(np.append(True, before[1:] != before[:-1]))
    sample, other = order[heads], order[heads - 1]
    padded = np.append(text, np.zeros(8, np.uint8))
    words = np.lib.stride_tricks.as_strided(padded, (len(text), 8), (1, 1)).copy().view(np.uint64).ravel()
    match = common_prefix(words, text, sample, other)
    if heads[0] == 0:
        match[0] = 0  # the first suffix has no predecessor
    # Pieces end in equal bytes here, so a match may run past one; it counts up to the end only.
    room = lambda at: ends[np.searchsorted(ends, at, side="right")] - 1 - at
    match = np.minimum(match, np.minimum(room(sample), room(other)))
    by_text = np.argsort(sample)
    sample, other, match = sample[by_text], other[by_text], match[by_text]
    count = np.minimum(np.diff(np.append(sample, len(text))), match - length + 1)
    found = count > 0
    begin = np.concatenate([sample[found], other[found]])
    end = begin + np.tile(count[found], 2)
    piece = np.searchsorted(ends, begin, side="right")
    start = (ends - sizes)[piece]
    return piece, begin - start, end - start
