"""Token ids packed into 64-bit words.

The upper four bits of a word select how many ids it holds and how wide each is; wide ones
take few places, narrow ones many.  An id too large for its place is written as all ones
there, an escape, and stands in full in a list behind the words.  Ids are packed in groups of
``GROUP`` that start with a word of their own, so all groups of a text are packed and read at
once, and a reader can start at any of them.
"""

from __future__ import annotations

import numpy as np

GROUP = 1024
WIDTHS = np.array([0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60])
PLACES = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
LIMITS = np.array([1 if w == 0 else 1 << 62 if w == 60 else (1 << w) - 1 for w in WIDTHS.tolist()])  # the first id that doesn't fit
ESCAPE_BITS = 32
TRIED = 6  # selectors compared for each word, those that suit the ids best on average


def group_starts(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every group, for texts of ``sizes`` ids one behind the other."""
    groups = -(-sizes // GROUP)
    first = np.repeat(np.cumsum(sizes) - sizes, groups)
    place = np.arange(len(first)) - np.repeat(np.cumsum(groups) - groups, groups)
    start = first + place * GROUP
    return start, np.minimum(start + GROUP, np.repeat(np.cumsum(sizes), groups))


def pack(ids: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words and escapes of all groups, and how many of each a group has."""
    # The selector that spends the fewest bits an id, for a word that starts at any place.
    share = 1 - np.searchsorted(np.sort(ids[::97]), LIMITS) / max(len(ids[::97]), 1)
    tried = np.sort(np.argsort(64 / PLACES + ESCAPE_BITS * share, kind="stable")[:TRIED])
    best, least = np.full(len(ids), len(WIDTHS) - 1, np.uint8), np.full(len(ids), 64, np.float32)
    for s in tried.tolist():
        places = int(PLACES[s])
        too_large = np.zeros(len(ids) + places, np.int32)
        np.cumsum(ids >= LIMITS[s], out=too_large[1: len(ids) + 1])
        too_large[len(ids) + 1:] = too_large[len(ids)]
        escapes = too_large[places:] - too_large[:len(ids)]
        # Without any width, escapes cannot be written.
        bits = escapes * np.float32(ESCAPE_BITS / places if WIDTHS[s] else 64) + np.float32(64 / places)
        better = bits < least
        best[better], least[better] = s, bits[better]
    group, at, until = np.arange(len(start)), start, end
    chosen = []
    while len(group):
        selector = best[at]
        chosen.append((group, at, selector))
        at = at + PLACES[selector]
        on = at < until
        group, at, until = group[on], at[on], until[on]
    if not chosen:
        none = np.zeros(len(start), np.int64)
        return np.empty(0, np.uint64), none, np.empty(0, np.uint32), none
    group, at, selector = (np.concatenate(part) for part in zip(*chosen))
    order = np.lexsort((at, group))
    group, at, selector = group[order], at[order], selector[order]

    words, escaped = selector.astype(np.uint64) << np.uint64(60), np.zeros(len(ids), bool)
    for s in np.unique(selector).tolist():
        mine = np.flatnonzero(selector == s)
        place = at[mine, None] + np.arange(PLACES[s])
        inside = place < end[group[mine], None]
        value = np.where(inside, ids[np.minimum(place, len(ids) - 1)], 0).astype(np.uint64)
        large = value >= LIMITS[s]
        escaped[place[large]] = True
        value[large] = LIMITS[s]
        if WIDTHS[s]:
            words[mine] |= np.bitwise_or.reduce(value << (WIDTHS[s] * np.arange(PLACES[s])).astype(np.uint64), 1)
    before = np.concatenate(([0], np.cumsum(escaped)))
    return words, np.bincount(group, minlength=len(start)), ids[escaped].astype(np.uint32), before[end] - before[start]


def unpack(words: np.ndarray, counts: np.ndarray, sizes: np.ndarray, escapes: np.ndarray) -> np.ndarray:
    """The ids of groups of ``sizes`` ids in ``counts`` words each, one behind the other."""
    selector = (words >> np.uint64(60)).astype(np.int64)
    held = PLACES[selector]
    group = np.repeat(np.arange(len(counts)), counts)
    before = np.cumsum(held) - held
    first = (np.cumsum(counts) - counts)[group]
    inside = before - before[first]  # ids of the group in earlier words
    start = (np.cumsum(sizes) - sizes)[group] + inside
    held = np.minimum(held, sizes[group] - inside)
    ids, escaped = np.zeros(int(sizes.sum()), np.uint32), np.zeros(int(sizes.sum()), bool)
    for s in np.unique(selector).tolist():
        if WIDTHS[s] == 0:
            continue
        mine = np.flatnonzero(selector == s)
        shift = (WIDTHS[s] * np.arange(PLACES[s])).astype(np.uint64)
        value = words[mine, None] >> shift & np.uint64((1 << int(WIDTHS[s])) - 1)
        used = np.arange(PLACES[s]) < held[mine, None]
        place = (start[mine, None] + np.arange(PLACES[s]))[used]
        ids[place] = value[used]
        escaped[place] = value[used] == LIMITS[s]
    ids[escaped] = escapes
    return ids
