"""Suffix sorting by induction with disk-backed queues.

Only the suffixes at which the text turns from falling to rising are sorted directly: their stretches up
to the next turn get names in sorted order, and the shorter text of names is sorted by the same method.
All other suffixes follow by induction.  A queue for each character receives, in sorted order,
the suffixes that start one place before those already sorted, so it is sorted as it fills.  The queues
are files of the running task, mapped into memory, and are read and filled in long stretches.
"""

from __future__ import annotations

import tempfile

import numpy as np

#: Suffixes taken from the queues at once at most.
STRETCH = 1 << 18
START = np.zeros(1, np.int64)


def _queue(n: int) -> np.ndarray:
    """``n`` places marked empty (-1), on disk; the file has no name and goes with the array."""
    with tempfile.TemporaryFile() as f:
        places = np.memmap(f, np.int32, "w+", shape=max(n, 1)).view(np.ndarray)
    places[:] = -1
    return places


def _within(sorted_chars: np.ndarray) -> np.ndarray:
    """How many equal characters stand before each place."""
    at = np.arange(len(sorted_chars))
    lead = np.ones(len(at), bool)
    lead[1:] = sorted_chars[1:] != sorted_chars[:-1]
    return at - np.maximum.accumulate(np.where(lead, at, 0))


def _drain(queue: np.ndarray, heads: np.ndarray, text: np.ndarray, follows: np.ndarray) -> None:
    """Read ``queue`` from its start and put each suffix's predecessor, where ``follows`` allows it, at its character's head."""
    at, stretch = 0, STRETCH
    while at < len(queue):
        part = queue[at:at + stretch]
        empty = part < 0
        taken = int(empty.argmax()) if empty.any() else len(part)
        before = part[:taken] - 1
        before = before[before >= 0]
        before = before[follows[before]]
        at += taken
        stretch = min(STRETCH, max(256, 2 * taken))
        if not len(before):
            continue
        chars = text[before]
        order = chars.argsort(kind="stable")
        chars = chars[order]
        lead = np.flatnonzero(chars[1:] != chars[:-1]) + 1
        lead = np.concatenate((START, lead))
        many = np.diff(lead, append=len(chars))
        distinct = chars[lead]
        queue[np.repeat(heads[distinct] - lead, many) + np.arange(len(chars))] = before[order]
        heads[distinct] += many


def _induced(text: np.ndarray, rising: np.ndarray, seeds: np.ndarray, span: int) -> np.ndarray:
    """All suffixes in order, given the turning points ``seeds`` in order; ``text`` ends with a lone 0."""
    chars = text[seeds]
    falling_of, seeds_of = np.bincount(text[~rising], minlength=span), np.bincount(chars, minlength=span)
    starts = np.cumsum(falling_of + seeds_of) - falling_of - seeds_of
    queue = _queue(len(seeds) + int(falling_of.sum()))
    order = np.argsort(chars, kind="stable")
    queue[(starts + falling_of)[chars[order]] + _within(chars[order])] = seeds[order]
    _drain(queue, starts.copy(), text, ~rising)
    is_falling = ~rising[queue]
    falling = np.array(queue[is_falling])
    # The rising suffixes follow from the end of the order, so their queues are kept back to front.
    rising_of = np.bincount(text[rising], minlength=span)
    total = (falling_of + rising_of)[::-1]
    starts = (np.cumsum(total) - total)[::-1]
    queue = _queue(len(text))
    back = falling[::-1]
    queue[(starts + rising_of)[text[back]] + _within(text[back])] = back
    queue[starts[0]] = len(text) - 1
    _drain(queue, starts, text, rising)
    return np.array(queue[::-1])


def suffix_order(text: np.ndarray, span: int) -> np.ndarray:
    """Start positions of all suffixes of ``text`` (values 1 to ``span`` - 1, then a lone 0) in sorted order."""
    n = len(text)
    step = np.sign(np.diff(text.astype(np.int64)))
    turn = np.where(step != 0, np.arange(n - 1), n - 1)
    turn = np.minimum.accumulate(turn[::-1])[::-1]
    rising = np.append(np.append(step, 1)[turn] > 0, True)
    seeds = np.flatnonzero(rising[1:] & ~rising[:-1]).astype(np.int32) + 1
    if len(seeds) > 1:
        order = _induced(text, rising, seeds, span)
        is_seed = np.zeros(n, bool)
        is_seed[seeds] = True
        ranked = order[is_seed[order]]
        names = np.zeros(n, np.int32)
        names[ranked] = np.cumsum(_differs(text, seeds, ranked))
        names = names[seeds]  # in text order, from 1; the last seed is the final 0
        if names.max() < len(seeds):
            shorter = suffix_order(np.append(names, 0).astype(np.int32), int(names.max()) + 1)
            seeds = seeds[shorter[1:]]
        else:
            seeds = ranked
    return _induced(text, rising, seeds, span)


def _differs(text: np.ndarray, seeds: np.ndarray, ranked: np.ndarray) -> np.ndarray:
    """Whether the stretch from each of ``ranked`` to the next turning point differs from the one before it."""
    length = np.zeros(len(text), np.int32)
    length[seeds] = np.diff(seeds, append=len(text) - 1) + 1
    a, b = ranked[:-1], ranked[1:]
    new = np.ones(len(ranked), bool)
    new[1:] = length[a] != length[b]
    open_pairs = np.flatnonzero(~new[1:])
    offset = 0
    while open_pairs.size:
        open_pairs = open_pairs[length[a[open_pairs]] > offset]
        same = text[a[open_pairs] + offset] == text[b[open_pairs] + offset]
        new[open_pairs[~same] + 1] = True
        open_pairs, offset = open_pairs[same], offset + 1
    return new


def common_prefix_reaches(data: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in ``order`` whether its first ``length`` bytes equal those of the one before it."""
    words = np.ndarray(max(len(data) - 7, 0), "<u8", data.tobytes(), strides=(1,))
    same = np.zeros(len(order), bool)
    pairs = np.arange(1, len(order))
    for offset in [*range(0, length - 7, 8), length - 8]:
        pairs = pairs[words[order[pairs] + offset] == words[order[pairs - 1] + offset]]
    same[pairs] = True
    return same
