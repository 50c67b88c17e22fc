"""Pre-tokens of byte-level BPE, found for many texts at once.

The split pattern is

    's|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+

Its matches are runs of characters of one class, apart from three rules: a run
takes one blank before it, white space before a word gives up its last
character, and a contraction such as 's is a match of its own.  Stated on an
array of character classes, these rules cost a few array operations per text.
"""

from __future__ import annotations

import functools
import sys

import numpy as np
import regex

LETTER, NUMBER, WHITE, OTHER = 1, 2, 3, 0
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


@functools.cache
def _classes() -> np.ndarray:
    """The class of every code point."""
    every = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, sys.maxunicode + 1)))
    table = np.zeros(len(every), np.uint8)
    for code, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (WHITE, r"\s+")):
        for m in regex.finditer(pattern, every):
            table[m.start() : m.end()] = code
    return table


@functools.cache
def library_classes() -> np.ndarray:
    """The class of every code point as the ``tokenizers`` library has it.

    Its Unicode tables are older than those of ``regex``, so some recent letters
    are none for it.  Over all code points in a row, each of its pre-tokens is a
    run of one class; the run's last character, put after a known one, tells which.
    """
    from tokenizers import pre_tokenizers

    split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    every = "".join(map(chr, range(0xD800))) + "\0" * 0x800 + "".join(map(chr, range(0xE000, sys.maxunicode + 1)))
    table = np.zeros(len(every), np.uint8)
    for _, (start, end) in split(every):
        joins = (k for k, known in ((LETTER, "a"), (NUMBER, "1"), (OTHER, "!")) if len(split(known + every[end - 1])) == 1)
        table[start:end] = next(joins, WHITE)
    table[32] = WHITE
    return table


def pretokens(
    data: np.ndarray, bounds: np.ndarray, classes: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Where each pre-token begins (in bytes, one more than there are), and each text's first.

    ``data`` holds the UTF-8 bytes of all texts, which begin at ``bounds``.
    ``classes`` gives every code point's class, by default that of ``regex``.
    """
    lead = (data & 0xC0) != 0x80
    byte_at = np.flatnonzero(lead)
    n = len(byte_at)
    if not n:
        return np.zeros(1, np.int64), np.zeros(len(bounds), np.int64)
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    kind = (_classes() if classes is None else classes)[points]
    text_at = np.searchsorted(byte_at, bounds)

    first = np.zeros(n + 1, bool)  # a text's first character, and the end of all
    first[text_at] = True
    white = kind == WHITE
    begins = np.ones(n, bool)
    begins[1:] = kind[1:] != kind[:-1]
    begins |= first[:-1]
    # The last white space before a word stands alone, or goes with the word if it is a blank.
    last = white.copy()
    last[:-1] &= ~white[1:]
    last &= ~first[1:]
    begins |= last
    joined = np.flatnonzero(last & (points == 32)) + 1
    begins[joined] = False

    quote = np.flatnonzero((points == 39) & begins)
    if len(quote):
        for i in quote.tolist():
            for tail in CONTRACTIONS:
                end = i + 1 + len(tail)
                same = points[i + 1 : end].tolist() == [ord(c) for c in tail]
                if same and not first[i + 1 : end].any():
                    begins[i + 1 : end] = False
                    if end < n and not (white[end] or first[end]):
                        begins[end] = True
                    break
    where = np.flatnonzero(begins)
    return np.append(byte_at[where], len(data)), np.searchsorted(where, text_at)
