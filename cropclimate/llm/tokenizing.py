"""Batch-encode texts with a ``tokenizers`` model, caching token ids per word."""

import json
import string
from collections.abc import Sequence
from itertools import chain, compress, count, repeat
from operator import is_

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer, pre_tokenizers

from cropclimate.llm.arrays import to_arrow_lists, offsets

TOKEN_TYPE = np.dtype("<u4")

_MAX_CACHED_WORDS = 600_000
_WORDS_PER_CALL = 256
_WHITESPACE_PROBE = " It's  two\twords,\r\n\n 12 ?! ́é\x0b\x0cΟΔΟΣ end. "

# Pipeline of a tokenizer that lowercases text and passes each letter run to its model separately.
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_RUN_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_RUN_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _RUN_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]
# Letters that need no normalization beyond lowercasing: Latin, Greek, Cyrillic, kana and Han.
_PLAIN_WORD_PATTERN = "^[A-Za-zÀ-ÖØ-öø-įĲ-žΑ-ΡΣ-ώЀ-џぁ-ゖァ-ヺ一-龥]+$"
_PUNCTUATION = string.punctuation.encode().translate(None, b"<|>")

_OTHER, _SPACE, _ALPHANUMERIC, _MARK = range(4)
_BYTE_CLASSES = bytes(
    _SPACE * byte.isspace()
    + _ALPHANUMERIC * byte.isalnum()
    + _MARK * (byte in _PUNCTUATION)
    for byte in (bytes([value]) for value in range(256))
)


def _encodes_letter_runs(config: dict) -> bool:
    """Check for the pipeline above, an end-of-word suffix, and only bracketed added tokens."""
    tags = [token["content"].encode() for token in config.get("added_tokens", [])]
    return (
        (config.get("normalizer") or {}).get("normalizers") == _LOWERCASE_NORMALIZERS
        and (config.get("pre_tokenizer") or {}).get("pretokenizers")
        == _RUN_PRE_TOKENIZERS
        and config["model"].get("end_of_word_suffix") == "</w>"
        and all(
            tag.startswith(b"<") and set(tag).isdisjoint(_PUNCTUATION) for tag in tags
        )
    )


def _split_texts(
    texts: Sequence[str], split_on_punctuation: bool
) -> tuple[pa.Array, np.ndarray]:
    """Split on ASCII whitespace and return the flattened words with each text's offset."""
    encoded = [text.encode() for text in texts]
    data = b" ".join([b"", *encoded])
    classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
    is_word_start = (classes[:-1] == _SPACE) & (classes[1:] != _SPACE)
    if split_on_punctuation:
        is_word_start |= (classes[:-1] == _ALPHANUMERIC) & (classes[1:] == _MARK)
    starts = np.flatnonzero(is_word_start) + 1
    buffers = map(pa.py_buffer, (np.append(starts, len(data)), data))
    words = pc.ascii_rtrim_whitespace(
        pa.LargeStringArray.from_buffers(len(starts), *buffers)
    )
    return words, np.searchsorted(starts, offsets([len(text) + 1 for text in encoded]))


def _encode_words_flat(tokenizer: Tokenizer, words: list[bytes]) -> np.ndarray:
    """Encode the words, each followed by a newline, into a flat array of token ids."""

    def encode_chunk(start: int) -> list[int]:
        text = b"\n".join([*words[start : start + _WORDS_PER_CALL], b""]).decode()
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    encoded_chunks = map(encode_chunk, range(0, len(words), _WORDS_PER_CALL))
    return np.fromiter(chain.from_iterable(encoded_chunks), TOKEN_TYPE)


def _as_bytes(values: pa.Array) -> list[bytes]:
    return values.cast(pa.large_binary()).to_numpy(zero_copy_only=False).tolist()


def _slice_id_bytes(ids: np.ndarray, end_offsets: np.ndarray) -> list[bytes]:
    """Split token ids at ``end_offsets`` and return each slice as bytes."""
    buffers = map(pa.py_buffer, (np.append(0, end_offsets) * TOKEN_TYPE.itemsize, ids))
    return _as_bytes(
        pa.Array.from_buffers(pa.large_binary(), len(end_offsets), [None, *buffers])
    )


class TextEncoder:
    """Caching encoder that matches the tokenizer's whole-text ids, without adding special tokens.

    A tokenizer that drops whitespace encodes each word independently, so word ids are stored in
    the bounded ``cache``. Frequent words tend to be seen first, so the newest entries are evicted
    first. Any other tokenizer bypasses the cache and encodes whole texts.

    If the tokenizer also lowercases and encodes letter runs separately, a word has one cache entry
    regardless of case and trailing punctuation, and plain-letter words go straight to the model.
    """

    def __init__(self, tokenizer_json: str, cache: dict[bytes, bytes] | None = None):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = {} if cache is None else cache
        text_ids, *word_ids = self._encode(
            [_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()]
        )
        self._by_word = text_ids == list(chain(*word_ids))
        self._by_run = self._by_word and _encodes_letter_runs(
            json.loads(tokenizer_json)
        )
        if self._by_run:
            self._model = Tokenizer(self._tokenizer.model)
            byte_level = pre_tokenizers.ByteLevel(
                add_prefix_space=False, use_regex=False
            )
            ((newline, _),) = byte_level.pre_tokenize_str("\n")
            line_splitter = pre_tokenizers.CharDelimiterSplit(newline)
            self._model.pre_tokenizer = pre_tokenizers.Sequence(
                [byte_level, line_splitter]
            )
            vocabulary = self._model.get_vocab()
            self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
            self._ends_word[
                [n for token, n in vocabulary.items() if token.endswith("</w>")]
            ] = True
        if self._by_word:
            # Words never contain a newline, so it is a safe separator for batching them in a call.
            self._tokenizer.add_tokens([AddedToken("\n", normalized=False)])
            self._separator = self._tokenizer.token_to_id("\n")

    def encode(self, texts: Sequence[str]) -> list[bytes]:
        """Return each text's token ids as the bytes of a ``TOKEN_TYPE`` array."""
        if not self._by_word:
            return [np.array(ids, TOKEN_TYPE).tobytes() for ids in self._encode(texts)]
        words, text_offsets = _split_texts(texts, self._by_run)
        dict_encoded = words.dictionary_encode()
        ids = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
        return _as_bytes(
            pc.binary_join(to_arrow_lists(ids, text_offsets), pa.scalar(b"", ids.type))
        )

    def _encode(self, texts: Sequence[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _look_up(self, unique_words: pa.Array) -> pa.Array:
        if len(self._known) > _MAX_CACHED_WORDS:
            for _ in range(len(self._known) - _MAX_CACHED_WORDS * 9 // 10):
                self._known.popitem()
        if self._by_run:
            is_plain = pc.match_substring_regex(unique_words, _PLAIN_WORD_PATTERN)
            unique_words = pc.if_else(
                is_plain, pc.utf8_lower(unique_words), unique_words
            )
        words = _as_bytes(unique_words)
        ids = list(map(self._known.get, words))
        miss_indices = list(compress(count(), map(is_, ids, repeat(None))))
        uncached_words = list({words[index] for index in miss_indices})
        self._learn(
            self._learn_plain(uncached_words) if self._by_run else uncached_words
        )
        for index in miss_indices:
            ids[index] = self._known[words[index]]
        return pa.array(ids, pa.large_binary())

    def _learn_plain(self, words: list[bytes]) -> list[bytes]:
        """Cache the words that the model can encode directly, and return the rest."""
        matches = pc.match_substring_regex(
            pa.array(words, pa.large_string()), _PLAIN_WORD_PATTERN
        )
        is_plain = matches.to_numpy(zero_copy_only=False)
        plain_words = list(compress(words, is_plain.tolist()))
        ids = _encode_words_flat(self._model, plain_words)
        end_offsets = np.flatnonzero(self._ends_word[ids]) + 1
        if len(end_offsets) != len(plain_words):
            # A word's last letter is out of vocabulary, so word boundaries cannot be recovered.
            return words
        self._known.update(zip(plain_words, _slice_id_bytes(ids, end_offsets)))
        return list(compress(words, (~is_plain).tolist()))

    def _learn(self, words: list[bytes]) -> None:
        ids = _encode_words_flat(self._tokenizer, words)
        sep_indices = np.flatnonzero(ids == self._separator)
        word_ids = _slice_id_bytes(
            np.delete(ids, sep_indices), sep_indices - np.arange(len(sep_indices))
        )
        self._known.update(zip(words, word_ids, strict=True))
