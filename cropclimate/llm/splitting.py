"""Pre-tokenize batches of texts into Arrow lists of words for a byte-level vocabulary."""

import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from cropclimate.llm.arrays import to_arrow_lists, offsets

# Pre-tokenizer pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)


@cache
def _character_classes() -> np.ndarray:
    """Build a lookup table from code point to its character class in ``SPLIT_PATTERN``."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = code_points.tobytes().decode("utf-32-le", "surrogatepass")
    classes = np.full(len(code_points), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, characters):
            classes[match.start() : match.end()] = char_class
    return classes


def _word_offsets(code_points: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the start of each ``SPLIT_PATTERN`` match in concatenated texts, plus the last end."""
    classes = _character_classes().take(code_points)
    is_space = classes == _SPACE
    is_text_boundary = np.zeros(len(code_points) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_word_start = is_text_boundary.copy()
    # A space attaches to the next word, so the last character of a whitespace run is split off.
    is_word_start[1:-1] |= (classes[1:] != classes[:-1]) & (
        code_points[:-1] != ord(" ")
    )
    is_word_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_text_boundary[1:-1]
    apostrophes = np.flatnonzero(is_word_start[:-1] & (code_points == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_text_boundary[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return np.flatnonzero(is_word_start)


def split_words(texts: Sequence[str], pattern: str = SPLIT_PATTERN) -> pa.Array:
    """Return the matches of ``pattern`` in each text.

    ``SPLIT_PATTERN`` boundaries depend only on neighbouring characters, so that pattern uses a
    vectorized path over the whole batch, which avoids creating a Python object per word.
    """
    if pattern != SPLIT_PATTERN:
        compiled_pattern = regex.compile(pattern)
        words = [compiled_pattern.findall(text, concurrent=False) for text in texts]
        return pa.array(words, pa.list_(pa.string()))
    joined = "".join(texts)
    text_offsets = offsets(list(map(len, texts)))
    data = joined.encode()
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    word_offsets = _word_offsets(code_points, text_offsets)
    byte_offsets = np.flatnonzero(np.frombuffer(data + b"\0", np.uint8) & 0xC0 != 0x80)
    buffers = map(pa.py_buffer, (byte_offsets[word_offsets].astype(np.int32), data))
    words = pa.StringArray.from_buffers(len(word_offsets) - 1, *buffers)
    return to_arrow_lists(words, np.searchsorted(word_offsets, text_offsets))
