"""Suffix arrays by induced sorting, with numpy."""

from __future__ import annotations

import numpy as np


def _groups(chars: np.ndarray, places: np.ndarray, into: list[list[np.ndarray]]) -> None:
    """Append each place to the list of its character, in order."""
    order = np.argsort(chars, kind="stable")
    chars, places = chars[order], places[order]
    cuts = [0, *(np.flatnonzero(chars[1:] != chars[:-1]) + 1).tolist(), len(chars)]
    for start, end in zip(cuts[:-1], cuts[1:]):
        into[chars[start]].append(places[start:end])


def _precede(now: np.ndarray, wanted: np.ndarray, into: list[list[np.ndarray]]) -> None:
    """Append the suffix before each of ``now`` to the list of its character, which ``wanted`` has, or -1 for others."""
    before = now - 1
    chars = wanted[before]  # the last entry stands for the place before the first
    own = np.flatnonzero(chars >= 0)
    if len(own):
        _groups(chars[own], before[own], into)


def _induce(text: np.ndarray, smaller: np.ndarray, seeds: np.ndarray, letters: int) -> np.ndarray:
    """Order of all suffixes from the order of the leftmost smaller ones.

    A suffix that is greater than the next one follows from it in an upward
    pass over the characters, one that is smaller in a downward pass.
    """
    starts: list[list[np.ndarray]] = [[] for _ in range(letters)]
    if len(seeds):
        _groups(text[seeds], seeds, starts)
    none = np.zeros(0, np.int32)
    greater: list[list[np.ndarray]] = [[] for _ in range(letters)]
    if not smaller[-1]:
        greater[text[-1]].append(np.array([len(text) - 1], np.int32))
    wanted = np.append(np.where(smaller, -1, text), -1).astype(np.int16)
    for char in range(letters):
        for now in greater[char]:  # grows meanwhile
            _precede(now, wanted, greater)
        _precede(np.concatenate([none, *starts[char]]), wanted, greater)
    less: list[list[np.ndarray]] = [[] for _ in range(letters)]
    wanted = np.append(np.where(smaller, text, -1), -1).astype(np.int16)
    for char in range(letters - 1, -1, -1):
        for now in less[char]:
            _precede(now, wanted, less)
        _precede(np.concatenate([none, *greater[char]])[::-1], wanted, less)
    return np.concatenate([none, *[part for char in range(letters) for part in [*greater[char], *[x[::-1] for x in less[char][::-1]]]]])


#: Characters compared at once; nine bits each.
_AT_ONCE = 7


def _packed(text: np.ndarray) -> np.ndarray:
    """The characters from each place on that are compared at once, as one number; zeros follow the text."""
    one = np.append(text, np.zeros(2 * _AT_ONCE, text.dtype)).astype(np.int64)
    two = one[:-1] << 9 | one[1:]
    four = two[:-2] << 18 | two[2:]
    return four[:-4] << 27 | four[4:] >> 9


def _by_content(text: np.ndarray, places: np.ndarray, depth: int) -> np.ndarray:
    """Order suffixes by their first characters; those still equal are sorted again by the next ones."""
    if not len(places):
        return places
    packed = _packed(text)
    out, group, open_ = places.copy(), np.zeros(len(places), np.int64), np.arange(len(places))
    for start in range(0, depth, _AT_ONCE):
        word = packed[np.minimum(out[open_] + start, len(text))]
        order = np.argsort(word)
        if start:
            order = order[np.argsort(group[open_][order], kind="stable")]
        word, out[open_] = word[order], out[open_][order]
        new = np.append(True, (word[1:] != word[:-1]) | (np.diff(group[open_]) != 0))
        group[open_] = open_[np.maximum.accumulate(np.where(new, np.arange(len(new)), 0))]
        alone = new & np.append(new[1:], True)
        open_ = open_[~alone]
        if not len(open_):
            break
    return out


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``text`` (whole numbers from 0 to 511), ordered by their first ``depth`` characters at least.

    Suffixes are classified as greater or smaller than the next one.  Only the
    leftmost smaller ones, a third of all or less, are sorted by content, again
    and again among those that are still equal.  Their order then induces that
    of all others in linear time.
    """
    if len(text) < 2:
        return np.arange(len(text), dtype=np.int32)
    # A run of one character is smaller if a greater one follows.
    ends = np.flatnonzero(np.append(text[1:] != text[:-1], True))
    rising = np.append(text[ends[:-1]] < text[ends[:-1] + 1], False)
    smaller = np.repeat(rising, np.diff(ends, prepend=-1))
    left = (np.flatnonzero(smaller[1:] & ~smaller[:-1]) + 1).astype(np.int32)
    return _induce(text, smaller, _by_content(text, left, depth), int(text.max()) + 1)


def repeats_previous(text: np.ndarray, order: np.ndarray, size: int) -> np.ndarray:
    """Whether each suffix of ``order`` shares its first ``size`` characters with the one before it.

    The common prefixes are found in the order of the text, where neighbours
    lie together in memory, and then put in the order given.
    """
    before, packed = np.full(len(text), -1, np.int32), _packed(text)
    before[order[1:]] = order[:-1]
    place = np.flatnonzero(before >= 0)
    for k in [*range(0, size - _AT_ONCE, _AT_ONCE), size - _AT_ONCE]:  # the last ones may overlap
        place = place[packed[place + k] == packed[before[place] + k]]
    common = np.zeros(len(text), bool)
    common[place] = True
    return common[order]
