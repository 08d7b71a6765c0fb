"""Heuristic labelling functions that vote on whether a text is prose suitable for training.

The rules overlap by design and are treated as noisy: :mod:`cropclimate.llm.quality` estimates their
accuracies from their agreement. They use no word list, so they apply to any space-delimited script.
"""

import unicodedata
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np

from cropclimate.llm.words import Words, code_points, hash_shingles

GOOD, ABSTAIN, BAD = 1, 0, -1

NUM_CHARACTER_CLASSES = 8
_SPACE, _LETTER, _CAPITAL, _DIGIT, _STOP, _EXCLAMATION, _PUNCTUATION, _SYMBOL = range(8)
# Ratios are unreliable for texts with fewer words than this.
_MIN_WORDS = 20


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        return _SPACE
    if category[0] in "LM":
        return _CAPITAL if category == "Lu" else _LETTER
    if category[0] == "N":
        return _DIGIT
    if character in ".?…。？؟।":
        return _STOP
    if character in "!！":
        return _EXCLAMATION
    return (
        _PUNCTUATION if category[0] == "P" and character not in "#%&*@\\_" else _SYMBOL
    )


# Code points beyond this lookup table are mostly emoji and are clipped to its last entry, a symbol.
_CHARACTER_CLASSES = np.array(
    [_classify_character(chr(code)) for code in range(1 << 16)], np.uint8
)


class TextProfile(NamedTuple):
    """Text statistics used by the labellers. Shares range from 0 to 1; rates are per word."""

    words: int
    letter_share: float
    capital_share: float
    symbol_rate: float
    exclamation_rate: float
    stop_rate: float
    mean_word_length: float
    top_word_share: float
    stutter_share: float
    repeated_phrase_share: float
    repeated_line_share: float
    finished_line_share: float


class AnalyzedText(NamedTuple):
    """The character classes, word hashes and profile of a text."""

    kinds: np.ndarray
    words: np.ndarray
    profile: TextProfile


def read_text(text: str) -> AnalyzedText:
    """Analyze the full text and compute its profile. All statistics are zero for empty text."""
    characters = code_points(text)
    char_classes = _CHARACTER_CLASSES.take(characters, mode="clip")
    class_counts = np.bincount(char_classes, minlength=NUM_CHARACTER_CLASSES).tolist()
    words = Words(characters, char_classes != _SPACE).hashes()
    trigrams = np.sort(hash_shingles(words, 3))
    lines = [line for line in map(str.strip, text.splitlines()) if line]
    n_non_space = len(text) - class_counts[_SPACE]
    n_letters = class_counts[_LETTER] + class_counts[_CAPITAL]
    per_word = 1 / max(len(words), 1)
    per_line = 1 / max(len(lines), 1)
    profile = TextProfile(
        words=len(words),
        letter_share=n_letters / max(n_non_space, 1),
        capital_share=class_counts[_CAPITAL] / max(n_letters, 1),
        symbol_rate=class_counts[_SYMBOL] * per_word,
        exclamation_rate=class_counts[_EXCLAMATION] * per_word,
        stop_rate=class_counts[_STOP] * per_word,
        mean_word_length=n_non_space * per_word,
        top_word_share=np.unique(words, return_counts=True)[1].max(initial=0)
        * per_word,
        stutter_share=np.count_nonzero(words[1:] == words[:-1]) * per_word,
        repeated_phrase_share=np.count_nonzero(trigrams[1:] == trigrams[:-1])
        * per_word,
        repeated_line_share=(len(lines) - len(set(lines))) * per_line,
        finished_line_share=sum(
            _classify_character(line[-1]) == _STOP for line in lines
        )
        * per_line,
    )
    return AnalyzedText(char_classes, words, profile)


Labeller = Callable[[TextProfile], int]


def _make_labeller(
    vote: int, condition: Callable[[TextProfile], bool], min_words: int = 1
) -> Labeller:
    return lambda profile: (
        vote if profile.words >= min_words and condition(profile) else ABSTAIN
    )


LABELLERS: Mapping[str, Labeller] = {
    "few_letters": _make_labeller(BAD, lambda p: p.letter_share < 0.7, _MIN_WORDS),
    "no_letters": _make_labeller(BAD, lambda p: p.letter_share < 0.2),
    "many_symbols": _make_labeller(BAD, lambda p: p.symbol_rate > 0.3, min_words=8),
    "shouting": _make_labeller(BAD, lambda p: p.capital_share > 0.5),
    "exclaiming": _make_labeller(BAD, lambda p: p.exclamation_rate > 0.3, min_words=8),
    "odd_words": _make_labeller(
        BAD, lambda p: not 2.5 < p.mean_word_length < 15, _MIN_WORDS
    ),
    "one_word_dominates": _make_labeller(
        BAD, lambda p: p.top_word_share > 0.3, _MIN_WORDS
    ),
    "stuttering": _make_labeller(BAD, lambda p: p.stutter_share > 0.3, min_words=8),
    "repeated_phrases": _make_labeller(BAD, lambda p: p.repeated_phrase_share > 0.5),
    "repeated_lines": _make_labeller(BAD, lambda p: p.repeated_line_share > 0.4),
    "no_sentences": _make_labeller(BAD, lambda p: p.stop_rate < 0.005, 5 * _MIN_WORDS),
    "unfinished_lines": _make_labeller(
        BAD, lambda p: p.finished_line_share < 0.2, _MIN_WORDS
    ),
    "plain_varied_words": _make_labeller(
        GOOD, lambda p: p.letter_share > 0.9 and p.repeated_phrase_share < 0.3
    ),
    "calm_sentences": _make_labeller(
        GOOD,
        lambda p: p.stop_rate > 0.02
        and p.symbol_rate + p.exclamation_rate + p.stutter_share < 0.2,
    ),
    "tidy_paragraphs": _make_labeller(
        GOOD,
        lambda p: p.finished_line_share > 0.8
        and max(p.capital_share, p.top_word_share) < 0.1,
    ),
}


def apply_labellers(
    profile: TextProfile, labellers: Mapping[str, Labeller] = LABELLERS
) -> list[int]:
    """Return each labeller's vote: ``GOOD``, ``BAD`` or ``ABSTAIN``."""
    return [labeller(profile) for labeller in labellers.values()]
