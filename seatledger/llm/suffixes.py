"""Sort the suffixes of a byte string in two stages, and find long common prefixes.

A suffix is *rising* if it is smaller than the suffix after it, else *falling*.
Only rising suffixes are compared directly.  The falling ones follow from one scan
over the buckets of first bytes in ascending order: the suffix in front of the
one just scanned, if falling, takes the next free place of its own bucket.
The scan handles a bucket's suffixes together, so it runs in numpy.

Order is settled up to ``depth`` bytes; equal beginnings of that length may stand
in any order.
"""

from __future__ import annotations

import numpy as np


def words(text: np.ndarray, order: str = ">u8") -> np.ndarray:
    """The eight bytes from every position on as one integer, without copying the text."""
    return np.ndarray((len(text) - 7,), dtype=order, buffer=text.data, strides=(1,))


def falling(text: np.ndarray) -> np.ndarray:
    """True where a suffix is larger than its successor; the last one is."""
    step = np.flatnonzero(text[:-1] != text[1:])
    falls = np.append(text[step] > text[step + 1], True)
    return np.repeat(falls, np.diff(np.concatenate(([-1], step, [len(text) - 1]))))


def direct_sort(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes at ``starts`` by their first ``depth`` bytes, eight at a time while there are ties."""
    word = words(text)
    keys = word[starts].astype(np.uint64)
    order = np.argsort(keys, kind="stable")
    starts, keys = starts[order], keys[order]
    differs = np.append(True, keys[1:] != keys[:-1])
    group = np.cumsum(differs)
    for at in range(8, depth, 8):
        tied = np.flatnonzero(~differs | np.append(~differs[1:], False))
        if not len(tied):
            break
        keys = word[np.minimum(starts[tied] + at, len(word) - 1)].astype(np.uint64)
        order = np.lexsort((keys, group[tied]))
        starts[tied], keys = starts[tied][order], keys[order]
        differs[tied[1:]] |= keys[1:] != keys[:-1]
        group = np.cumsum(differs)
    return starts


def suffix_order(text: np.ndarray, wanted: np.ndarray, depth: int) -> np.ndarray:
    """Start positions of the ``wanted`` suffixes (a mask) in ascending order.

    ``text`` needs ``depth + 8`` zero bytes at its end, none of them wanted.
    """
    falls = falling(text)
    # A falling suffix is placed by its successor, so what follows it is needed up to the next rising one.
    rising = np.flatnonzero(~falls)
    last = np.flatnonzero(wanted & falls & ~np.append(wanted[1:], False))
    stop = np.append(rising, len(text) - 1)[np.searchsorted(rising, last)]
    reach = np.zeros(len(text) + 1, dtype=np.int32)
    np.add.at(reach, last, 1)
    np.add.at(reach, stop + 1, -1)
    needed = wanted | (np.cumsum(reach[:-1], dtype=np.int32) > 0)
    direct = direct_sort(text, np.flatnonzero(needed & ~falls), depth)
    edges = np.searchsorted(text[direct], np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    if needed[-1]:
        waiting[text[-1]].append(np.array([len(text) - 1]))
    found = []

    def place(scanned: np.ndarray, own: int) -> np.ndarray:
        """Put the falling predecessors into their buckets; those of the scanned bucket come back."""
        before = scanned[scanned > 0] - 1
        before = before[falls[before] & needed[before]]
        first = text[before]
        order = np.argsort(first, kind="stable")
        before, first = before[order], first[order]
        cuts = np.flatnonzero(np.diff(first)) + 1
        again = before[:0]
        for part in np.split(before, cuts) if len(before) else ():
            if text[part[0]] == own:
                again = part
            else:
                waiting[text[part[0]]].append(part)
        return again

    for byte in range(256):
        wave = np.concatenate(waiting[byte]) if waiting[byte] else direct[:0]
        while len(wave):
            found.append(wave)
            wave = place(wave, byte)
        own = direct[edges[byte]:edges[byte + 1]]
        if len(own):
            found.append(own)
            place(own, byte)
    order = np.concatenate(found) if found else direct[:0]
    return order[wanted[order]]


def common_prefixes(text: np.ndarray, order: np.ndarray, length: int) -> np.ndarray:
    """For each suffix in order, whether it shares its first ``length`` bytes with the one before it."""
    word, same = words(text), np.ones(len(order), dtype=bool)
    same[:1] = False
    for at in [*range(0, length - 7, 8), length - 8]:
        left = np.flatnonzero(same)
        same[left] = word[order[left] + at] == word[order[left - 1] + at]
    return same
