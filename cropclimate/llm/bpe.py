"""Byte-level BPE that encodes each distinct word in the corpus once.

Encoding splits the texts into pre-tokens, called words here. They are shuffled by word, each
distinct word is encoded, the ids are joined back to their positions, and each text is reassembled
by position. Word frequencies are heavily skewed, so there are two paths. The most frequent words,
limited in number and length, are pre-aggregated into counts and their ids are broadcast. All
other words are exploded with their positions, so their shuffle has no hot keys.
"""

import base64
import heapq
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_set,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cropclimate.llm import varint
from cropclimate.llm.arrays import (
    to_arrow_lists,
    from_arrow_lists,
    offsets,
    slices_by_weight,
)
from cropclimate.llm.frames import (
    BLOCK_BYTES,
    iter_texts,
    releasing_memory,
    materialize,
    iter_text_blocks,
    text_function,
)
from cropclimate.llm.splitting import SPLIT_PATTERN, split_words

_MAX_FREQUENT_WORD_BYTES = 32
_COUNT_BATCH_BYTES = 32 * BLOCK_BYTES
_LAYOUT_BATCH_BYTES = 4 * BLOCK_BYTES
_WORDS_PER_BATCH = 200_000
_RARE_WORD_SLOT = 0
# Join key: doc_id (0 if null) and a hash of the text. Duplicate rows get the same token ids.
_ROW_KEY = ["id_key", "text_key"]
_POSITION_DDL = "id_key long, text_key long, position int"
_LAYOUT_DDL = """doc_id long, id_key long, text_key long,
    n_words int, slots binary, rare_words array<string>"""


@dataclass(frozen=True)
class Vocabulary:
    """Token ranks and the pre-tokenization regex; a rank is both token id and merge priority."""

    ranks: Mapping[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "Vocabulary":
        """Load a driver-local file with one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode_word(self, word: str) -> list[int]:
        """Encode a word by repeatedly merging its lowest-rank adjacent pair, leftmost first.

        Merging stops when no pair forms a token. Candidate pairs are kept in a heap, so a word
        of n bytes takes O(n log n) time.
        """
        data, get_rank = word.encode(), self.ranks.get
        if (word_rank := get_rank(data)) is not None:
            return [word_rank]
        size = len(data)
        end_of = list(range(1, size + 2))
        start_of = list(range(-1, size))
        pairs = [(get_rank(data[i : i + 2]), i, i + 1, i + 2) for i in range(size - 1)]
        heap = sorted(pair for pair in pairs if pair[0] is not None)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if end_of[start] != middle or end_of[middle] != end:
                continue
            end_of[start], end_of[middle], start_of[end] = end, 0, start
            prev_start = start_of[start]
            next_end = end_of[end]
            if prev_start >= 0 and (rank := get_rank(data[prev_start:end])) is not None:
                heapq.heappush(heap, (rank, prev_start, start, end))
            if (
                next_end <= size
                and (rank := get_rank(data[start:next_end])) is not None
            ):
                heapq.heappush(heap, (rank, start, end, next_end))
        return [self.ranks[data[i : end_of[i]]] for i in range(size) if end_of[i]]

    def token_bytes(self) -> pa.Array:
        """Build a lookup table of token bytes indexed by id, with null for unused ids."""
        by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            [by_id.get(rank) for rank in range(max(by_id) + 1)], pa.binary()
        )


def word_uses(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return word counts as ``(word, uses)``, pre-aggregating in each task before the shuffle."""
    pattern = vocabulary.pattern

    def build_count_batch(blocks: list[pa.Array]) -> pa.RecordBatch:
        counts = pc.value_counts(pa.chunked_array(blocks, pa.string()))
        return pa.record_batch(counts.flatten(), ["word", "uses"])

    @releasing_memory
    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, buffered_bytes = [], 0
        for batch in batches:
            for _, texts in iter_text_blocks(batch["text"]):
                blocks.append(split_words(texts, pattern).flatten())
                buffered_bytes += blocks[-1].nbytes
                if buffered_bytes > _COUNT_BATCH_BYTES:
                    yield build_count_batch(blocks)
                    blocks, buffered_bytes = [], 0
        yield build_count_batch(blocks)

    return (
        docs.select("text")
        .mapInArrow(count_words, "word string, uses long")
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )


def _collect_frequent_words(
    docs: DataFrame, vocabulary: Vocabulary, max_words: int
) -> pa.RecordBatch:
    """Collect ``(word, ids)`` for up to ``max_words`` short repeated words, most frequent first."""
    is_short = octet_length("word") <= _MAX_FREQUENT_WORD_BYTES
    frequent_df = materialize(
        word_uses(docs, vocabulary).where(is_short & (col("uses") > 1))
    )
    for frequency, n_words in sorted(
        frequent_df.groupBy("uses").count().collect(), reverse=True
    ):
        max_words -= n_words
        if max_words < 0:
            frequent_df = frequent_df.where(col("uses") > frequency)
            break
    ids = text_function(vocabulary.encode_word, "array<int>")("word")
    table = (
        frequent_df.withColumn("ids", ids).toArrow().sort_by([("uses", "descending")])
    )
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in ("word", "ids")}
    )


def _build_layout_columns(word_lists: pa.Array, frequent_words: pa.Array) -> list:
    """Build the ``n_words``, ``slots`` and ``rare_words`` columns from pre-tokenized texts."""
    words = word_lists.flatten()
    n_words = word_lists.value_lengths()
    bounds = offsets(n_words.to_numpy())
    dict_encoded = words.dictionary_encode()
    # Probe the block's few distinct words with the many frequent ones to keep the hash table small.
    matches = pc.index_in(frequent_words, dict_encoded.dictionary)
    slot_map = np.full(len(dict_encoded.dictionary), _RARE_WORD_SLOT, np.uint32)
    slot_map[matches.drop_null().to_numpy()] = (
        pc.indices_nonzero(matches.is_valid()).to_numpy() + 1
    )
    slots = slot_map[dict_encoded.indices.to_numpy()]
    rare_words = to_arrow_lists(
        words.filter(slots == _RARE_WORD_SLOT),
        offsets(slots == _RARE_WORD_SLOT)[bounds],
    )
    return [
        n_words,
        list(map(varint.encode, np.split(slots, bounds[1:-1]))),
        rare_words,
    ]


def _build_layouts(
    docs: DataFrame, pattern: str, frequent_words: pa.Array
) -> DataFrame:
    """Dictionary-encode each text as one slot per word.

    A slot is a 1-based index into ``frequent_words``, or ``_RARE_WORD_SLOT`` as a placeholder for
    the next entry in the row's ``rare_words``.
    """
    schema = to_arrow_schema(StructType.fromDDL(_LAYOUT_DDL))

    @releasing_memory
    def build_layout_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            for row_slice in slices_by_weight(sizes, _LAYOUT_BATCH_BYTES):
                keys = batch[row_slice].select(["doc_id", *_ROW_KEY]).columns
                blocks = iter_text_blocks(batch["text"][row_slice])
                words = pa.concat_arrays(
                    [split_words(texts, pattern) for _, texts in blocks]
                )
                yield pa.record_batch(
                    [*keys, *_build_layout_columns(words, frequent_words)],
                    schema=schema,
                )

    keys = {"id_key": coalesce("doc_id", lit(0)), "text_key": xxhash64("text")}
    keyed_df = docs.select(col("doc_id").cast("long"), "text").withColumns(keys)
    return keyed_df.mapInArrow(build_layout_batches, _LAYOUT_DDL)


@releasing_memory
def _explode_rare_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch["rare_words"]
        row_idx = words.value_parent_indices().to_numpy()
        positions = (
            np.arange(len(row_idx)) - offsets(words.value_lengths().to_numpy())[row_idx]
        )
        exploded = batch.select(_ROW_KEY).take(row_idx)
        exploded = exploded.append_column("position", pa.array(positions, pa.int32()))
        yield exploded.append_column("word", words.flatten())


def _reassemble_token_ids(batch: pa.RecordBatch, frequent_ids: pa.Array) -> pa.Array:
    """Reassemble each text's token ids from its slots and the ordered ids of its rare words."""
    n_words = batch["n_words"].to_numpy()
    slots = np.concatenate(
        list(map(varint.decode, batch["slots"].to_pylist(), n_words.tolist()))
    )
    is_rare = slots == _RARE_WORD_SLOT
    id_lists = pa.concat_arrays(
        [frequent_ids.take(slots[~is_rare] - 1), batch["rare_ids"].flatten()]
    )
    rare_cumsum = np.cumsum(is_rare)
    rare_offset = len(slots) - np.count_nonzero(is_rare)
    indices = np.where(
        is_rare, rare_offset + rare_cumsum - 1, np.arange(len(slots)) - rare_cumsum
    )
    ids, tokens_per_word = from_arrow_lists(id_lists.take(indices))
    return to_arrow_lists(ids, offsets(tokens_per_word)[offsets(n_words)])


def _encode_rare_words(layouts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Encode rare words and aggregate their token ids per row key, ordered by position."""

    @releasing_memory
    def encode_sorted_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encode_cached = lru_cache(1)(vocabulary.encode_word)
        for batch in batches:
            ids = pa.array(
                map(encode_cached, iter_texts(batch["word"])), pa.list_(pa.int32())
            )
            yield batch.drop_columns("word").append_column("ids", ids)

    # Rebalancing splits partitions skewed by frequent words that are too long to broadcast.
    return (
        layouts.mapInArrow(_explode_rare_words, f"{_POSITION_DDL}, word string")
        .hint("rebalance", "word")
        .sortWithinPartitions("word")
        .mapInArrow(encode_sorted_words, f"{_POSITION_DDL}, ids array<int>")
        .groupBy(*_ROW_KEY)
        .agg(
            sort_array(collect_set(struct("position", "ids")))["ids"].alias("rare_ids")
        )
    )


def _join_token_bytes(id_lists: pa.Array, token_table: pa.Array) -> pa.Array:
    lengths = id_lists.value_lengths().fill_null(0).to_numpy()
    chunks = []
    for row_slice in slices_by_weight(lengths, _WORDS_PER_BATCH):
        flat_ids = id_lists[row_slice].flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(token_table))
        )
        tokens = token_table.take(pc.if_else(in_range, flat_ids, None))
        joined = pc.binary_join(
            to_arrow_lists(tokens, offsets(lengths[row_slice])), b""
        )
        chunks.append(pc.if_else(id_lists[row_slice].is_valid(), joined, None))
    return pa.chunked_array(chunks, pa.binary()).combine_chunks()


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_frequent_words: int = 1_000_000,
    with_decoded: bool = False,
) -> DataFrame:
    """Tokenize every row into ``(doc_id, ids)``, without special tokens.

    Null and empty texts produce empty arrays. Duplicate rows, and rows with a null or non-unique
    ``doc_id``, each get the token ids of their own text. ``max_frequent_words`` limits the
    broadcast size and never changes the result. ``with_decoded`` adds a ``decoded`` column,
    equivalent to :func:`decode` of the ids but computed in the same worker.
    """
    frequent_words, frequent_ids = _collect_frequent_words(
        docs, vocabulary, max_frequent_words
    ).columns
    token_table = vocabulary.token_bytes()

    @releasing_memory
    def reassemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slices_by_weight(
                batch["n_words"].to_numpy(), _WORDS_PER_BATCH
            ):
                ids = _reassemble_token_ids(batch[row_slice], frequent_ids)
                decoded = (
                    {"decoded": _join_token_bytes(ids, token_table)}
                    if with_decoded
                    else {}
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][row_slice], "ids": ids, **decoded}
                )

    # Both consumers of the layouts read every column, so Spark reuses a single shuffle.
    layouts = _build_layouts(docs, vocabulary.pattern, frequent_words).repartition(
        *_ROW_KEY
    )
    joined_df = layouts.join(
        _encode_rare_words(layouts, vocabulary).hint("merge"), _ROW_KEY, "left"
    )
    schema = "doc_id long, ids array<int>" + (
        ", decoded binary" if with_decoded else ""
    )
    return joined_df.mapInArrow(reassemble, schema)


def decode(ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode a column of token id arrays to bytes using a map-side join with the token table.

    The table is only as large as the vocabulary, so no shuffle is needed. An empty array decodes to
    empty bytes. The result is null if the array is null or contains a null or unknown token id.
    """
    token_table = vocabulary.token_bytes()

    def decode_ids(id_lists: pa.Array) -> pa.Array:
        return _join_token_bytes(id_lists, token_table)

    return arrow_udf(decode_ids, "binary")(ids)
