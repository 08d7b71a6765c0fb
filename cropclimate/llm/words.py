"""Compute word hashes, shingle hashes and MinHash signatures for a single text."""

import numpy as np

from cropclimate.llm.arrays import splitmix64, offsets, concat_ranges

SHINGLE_WORDS = 5

_SHINGLE_MULTIPLIER = np.uint64(0xD6E8FEB86659FD93)


def code_points(text: str) -> np.ndarray:
    """Return the text's Unicode code points; ``.view("<U1")`` converts them back to characters."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


class Words:
    """The words of a text, defined as runs of characters selected by a boolean mask.

    A word's hash is the sum of the hashes of its (position, character) pairs, so prefix sums give
    the hash of any word or word prefix with a single subtraction.
    """

    def __init__(self, characters: np.ndarray, word_mask: np.ndarray):
        padded = np.concatenate([[False], word_mask, [False]])
        boundaries = np.flatnonzero(padded[1:] != padded[:-1])
        self.lengths = boundaries[1::2] - boundaries[::2]
        self._starts = offsets(self.lengths)[:-1]
        char_hashes = splitmix64(
            concat_ranges(0, self.lengths) << 21 | characters[word_mask]
        )
        self._sums = np.zeros(len(char_hashes) + 1, np.uint64)
        np.cumsum(char_hashes, out=self._sums[1:])

    @classmethod
    def between_spaces(cls, text: str) -> "Words":
        """Split on ASCII whitespace, lowercasing ASCII letters only."""
        data = np.frombuffer(text.encode().lower(), np.uint8)
        return cls(data, (data != 32) & ((data < 9) | (data > 13)))

    @classmethod
    def alphanumeric(cls, text: str) -> "Words":
        """Extract lowercased alphanumeric runs in any script; punctuation acts as a separator."""
        characters = code_points(text.lower())
        return cls(characters, np.strings.isalnum(characters.view("<U1")))

    def hashes(self, prefix_length: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first ``prefix_length`` characters."""
        lengths = (
            self.lengths
            if prefix_length is None
            else np.minimum(self.lengths, prefix_length)
        )
        return self._sums[self._starts + lengths] - self._sums[self._starts]


def hash_shingles(word_hashes: np.ndarray, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Return a 64-bit hash per ``width``-word shingle, in order; empty if there are fewer words."""
    n_shingles = max(len(word_hashes) - width + 1, 0)
    hashes = word_hashes[:n_shingles].copy()
    for offset in range(1, width):
        hashes *= _SHINGLE_MULTIPLIER
        hashes += word_hashes[offset : offset + n_shingles]
    return splitmix64(hashes)


class MinHashPermutations:
    """A fixed family of pseudo-random permutations of shingle hashes, for MinHash signatures."""

    def __init__(self, n_permutations: int):
        seeds = splitmix64(np.arange(n_permutations))[:, None]
        self._factors = seeds.astype(np.uint32) | np.uint32(1)
        self._shifts = (seeds >> np.uint64(32)).astype(np.uint32)

    def ranks(self, hashes: np.ndarray) -> np.ndarray:
        """Return the permuted hash of each shingle, with one row per permutation."""
        permuted = self._factors * hashes.astype(np.uint32)
        permuted += self._shifts
        return permuted

    def minima(self, hashes: np.ndarray, chunk_size: int = 512) -> np.ndarray:
        """Compute the MinHash signature in cache-sized chunks; ``hashes`` must not be empty."""
        starts = range(0, len(hashes), chunk_size)
        return np.min(
            [self.ranks(hashes[i : i + chunk_size]).min(axis=1) for i in starts], axis=0
        )
