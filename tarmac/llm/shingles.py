"""Hashes of words and of five-word shingles for many texts at once."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

from tarmac.llm.texts import GROUP_LETTERS, groups

SHINGLE_WORDS = 5
BASE = 0x5851F42D4C957F2D
SPACE = np.zeros(129, bool)
SPACE[[ord(char) for char in " \t\n\r\v\f"]] = True


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that all their bits depend on each other."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


@lru_cache(maxsize=1)
def powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The first 2**bits powers of BASE and of its inverse modulo 2**64."""
    return tuple(np.cumprod(np.append(np.uint64(1), np.full((1 << bits) - 1, base, np.uint64)), dtype=np.uint64)
                 for base in (BASE, pow(BASE, -1, 1 << 64)))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A hash of every lower-cased word, one text after the other, and the number of words of each text.

    Words end at ASCII white space.
    """
    found = [group_hashes(group) for group in groups(texts)] or [group_hashes([])]
    return tuple(np.concatenate(column) for column in zip(*found))


def group_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The same for texts that are worked on together."""
    lowered = [text.lower() for text in texts]
    letters = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    change = np.flatnonzero(np.diff(~SPACE[np.minimum(letters, 128)], prepend=False, append=False))
    starts, ends = change[::2], change[1::2]
    power, inverse = powers(max(GROUP_LETTERS.bit_length(), len(letters).bit_length()))
    total = np.cumsum(letters * power[:len(letters)], dtype=np.uint64)
    first = np.where(starts > 0, total[starts - 1], np.uint64(0)) if len(starts) else total[:0]
    hashes = mix((total[ends - 1] - first) * inverse[starts]) if len(starts) else total[:0]
    bounds = np.searchsorted(starts, np.cumsum([0, *(len(text) + 1 for text in lowered)]))
    return hashes, np.diff(bounds)


def shingles(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text number, hash, count) of the different shingles of all texts, in order of text number.

    A shorter text is one shingle; a text without words has none.
    """
    words, lengths = word_hashes(texts)
    ends = np.cumsum(lengths)
    text = np.repeat(np.arange(len(texts)), lengths)
    place = np.arange(len(words)) - np.repeat(ends - lengths, lengths)
    left = np.repeat(lengths, lengths) - place
    found = np.zeros(len(words), np.uint64)
    for step in range(SHINGLE_WORDS):
        part = words[step:] * np.uint64(pow(BASE, step, 1 << 64))
        found[:len(part)] += np.where(left[:len(part)] > step, part, np.uint64(0))
    whole = (left >= SHINGLE_WORDS) | (place == 0)
    text, found = text[whole], mix(found[whole])
    order = np.lexsort((found, text))
    text, found = text[order], found[order]
    new = np.flatnonzero(np.append(True, (found[1:] != found[:-1]) | (text[1:] != text[:-1]))[:len(found)])
    return text[new], found[new], np.diff(np.append(new, len(found)))
