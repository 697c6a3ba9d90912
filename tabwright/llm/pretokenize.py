"""Splits text into the words that byte-level BPE merges within.

The vocabularies' split pattern is
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
A regular expression engine walks it one character at a time; here every
character's class comes from one table lookup, and the word starts follow from
comparing neighbouring classes, so a whole text is split by a few array
operations.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import regex

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or other."""
    table = np.zeros(0x110000, np.uint8)
    points = np.r_[0:0xD800, 0xE000:0x110000].astype("<u4")
    text = points.tobytes().decode("utf-32-le")
    for label, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, text):
            table[points[run.start() : run.end()]] = label
    return table


def split_texts(texts: list[str]) -> tuple[list[str], list[int]]:
    """The words of all texts in order, and how many there are up to the end of each text."""
    joined = "".join(texts)
    if not joined:
        return [], [0] * len(texts)
    points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    n = len(points)
    text_ends = np.cumsum([len(t) for t in texts])
    first = np.zeros(n + 1, bool)
    first[0] = True
    first[text_ends] = True
    kind = character_classes()[points]
    starts = first[:-1].copy()
    starts[1:] |= kind[1:] != kind[:-1]
    space = kind == SPACE
    # The last white-space character before a word splits from the run before it;
    # a blank there joins the word, so the word's own start moves onto the blank.
    before_word = np.flatnonzero(space[:-1] & ~space[1:] & ~first[1:-1])
    starts[before_word] = True
    starts[before_word[points[before_word] == 32] + 1] = False
    # A contraction needs its apostrophe at a word start, which a blank in front takes away.
    apostrophes = np.flatnonzero((points[:-1] == 39) & starts[:-1] & (kind[1:] == LETTER) & ~first[1:-1])
    for at in apostrophes.tolist():
        for ending in CONTRACTIONS:
            end = at + 1 + len(ending)
            if joined.startswith(ending, at + 1) and not first[at + 2 : end].any():
                starts[at + 1] = False
                if end < n:
                    starts[end] = True
                break
    cuts = np.flatnonzero(starts)
    ends = np.searchsorted(cuts, text_ends).tolist()
    cuts = cuts.tolist()
    cuts.append(n)
    return [joined[a:b] for a, b in zip(cuts, cuts[1:])], ends
