"""Read and write a tokenized corpus as compact binary files, sorted by ascending ``doc_id``.

Token ids are replaced by their corpus frequency rank, so the most frequent take one byte in
:mod:`cropclimate.llm.varint` encoding. A corpus directory contains::

    vocabulary/   Parquet: rank, token_id, uses
    shards/       <start>.bin, where start is the total token count of all earlier files
    manifest/     Parquet, written last: file, offset, size, start, n_docs, n_tokens of each block

Each shard is a sequence of blocks of whole documents. All numbers are little-endian. Block layout::

    "TOK1", start (8 bytes), document count (4), non-null doc_id count (4), CRC-32 of the body (4)
    non-null doc_ids (8 each); documents with a null doc_id come last
    token count of each document (4 each)
    control bytes, then data bytes, of all ranks
"""

import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import chain, groupby, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, spark_partition_id, xxhash64
from tokenizers import Tokenizer

from cropclimate.llm import varint
from cropclimate.llm.arrays import to_arrow_lists, offsets, slices_by_weight
from cropclimate.llm.frames import (
    broadcast_if_small,
    materialize,
    summed,
    iter_text_blocks,
)
from cropclimate.llm.tokenizing import TOKEN_TYPE, TextEncoder
from cropclimate.sources.scratch import temporary_scratch_dir

_MAGIC = b"TOK1"
_HEADER_FORMAT = "<4sQIII"
_MANIFEST_SCHEMA = (
    "file string, offset long, size long, start long, n_docs long, n_tokens long"
)
_MANIFEST_COLUMNS = _MANIFEST_SCHEMA.split()[::2]
_TOKENS_PER_BLOCK = 1 << 18
_BLOCKS_PER_TASK = 128
_ENCODE_BATCH_BYTES = 4 << 20


def _tokenize_documents(docs: DataFrame, tokenizer_json: str, end_id: int) -> DataFrame:
    """Tokenize documents, with a running token count (``through``) per partition (``part``)."""
    end_bytes = np.array([end_id], TOKEN_TYPE).tobytes()
    # Workers reuse a broadcast across tasks, so an encoder cached in it encodes most words once.
    worker_state = docs.sparkSession.sparkContext.broadcast(
        {"tokenizer": tokenizer_json}
    )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        if "encoder" not in worker_state.value:
            worker_state.value["encoder"] = TextEncoder(worker_state.value["tokenizer"])
        encoder = worker_state.value["encoder"]
        token_offset = 0
        for batch in batches:
            for row_slice, texts in iter_text_blocks(
                batch["text"], _ENCODE_BATCH_BYTES
            ):
                ids = [encoded + end_bytes for encoded in encoder.encode(texts)]
                doc_offsets = (
                    token_offset + offsets(list(map(len, ids))) // TOKEN_TYPE.itemsize
                )
                keys = {name: batch[name][row_slice] for name in ("part", "doc_id")}
                yield pa.record_batch({**keys, "through": doc_offsets[1:], "ids": ids})
                token_offset = doc_offsets[-1]

    sort_keys = [asc_nulls_last("doc_id"), xxhash64("text")]
    return (
        docs.select(col("doc_id").cast("long"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", spark_partition_id())
        .mapInArrow(
            tokenize_partition, "part int, doc_id long, through long, ids binary"
        )
    )


def _with_start_offsets(tokenized: DataFrame) -> DataFrame:
    """Return ``(doc_id, start, ids)``, using a prefix sum of per-partition token counts."""
    part_ids, counts = (
        tokenized.groupBy("part").max("through").toArrow().sort_by("part").columns
    )
    partition_offsets = pa.table(
        {"part": part_ids, "earlier": offsets(counts.to_numpy())[:-1]}
    )
    offsets_df = broadcast_if_small(
        tokenized.sparkSession.createDataFrame(partition_offsets)
    )
    start_expr = (
        f"earlier + through - octet_length(ids) DIV {TOKEN_TYPE.itemsize} AS start"
    )
    return tokenized.join(offsets_df, "part").selectExpr("doc_id", start_expr, "ids")


def _count_token_frequencies(tokenized: DataFrame, vocab_size: int) -> np.ndarray:
    def count_tokens(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(vocab_size)
        for _, ids, _ in _iter_blocks(batch):
            counts += np.bincount(ids, minlength=vocab_size)
        return counts

    return summed(tokenized.select("ids"), count_tokens, vocab_size).astype(np.int64)


def _iter_blocks(
    batch: pa.RecordBatch,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield size-bounded blocks of documents with their flattened token ids and lengths."""
    lengths = pc.binary_length(batch["ids"]).to_numpy() // TOKEN_TYPE.itemsize
    for row_slice in slices_by_weight(lengths, _TOKENS_PER_BLOCK):
        ids = np.frombuffer(b"".join(batch["ids"][row_slice].to_pylist()), TOKEN_TYPE)
        yield batch[row_slice], ids, lengths[row_slice]


def _iter_contiguous_runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Yield batch slices, each keyed by the start offset of its contiguous token range."""
    run_start = prev_end = None
    for batch in batches:
        starts = batch["start"].to_numpy()
        ends = starts + pc.binary_length(batch["ids"]).to_numpy() // TOKEN_TYPE.itemsize
        for begin, end in pairwise(
            [0, *np.flatnonzero(starts[1:] != ends[:-1]) + 1, len(batch)]
        ):
            run_start = run_start if starts[begin] == prev_end else int(starts[begin])
            prev_end = ends[end - 1]
            yield run_start, batch[begin:end]


def pack_block(
    start: int, doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray
) -> bytes:
    """Serialize one block of a shard."""
    valid_ids = doc_ids.drop_null().to_numpy().astype("<i8")
    body = valid_ids.tobytes() + lengths.astype("<u4").tobytes() + varint.encode(ranks)
    return (
        struct.pack(
            _HEADER_FORMAT,
            _MAGIC,
            start,
            len(lengths),
            len(valid_ids),
            zlib.crc32(body),
        )
        + body
    )


def unpack_block(block: bytes) -> tuple[int, pa.Array, np.ndarray, np.ndarray]:
    """Deserialize a block written by :func:`pack_block`; raise ``ValueError`` if it is corrupt."""
    magic, start, n_docs, n_valid, checksum = struct.unpack_from(_HEADER_FORMAT, block)
    body = memoryview(block)[struct.calcsize(_HEADER_FORMAT) :]
    if magic != _MAGIC or zlib.crc32(body) != checksum:
        raise ValueError("a block of tokens is damaged")
    valid_ids = pa.array(np.frombuffer(body, "<i8", n_valid))
    lengths = np.frombuffer(body, "<u4", n_docs, offset=8 * n_valid)
    ranks = varint.decode(body[8 * n_valid + 4 * n_docs :], int(lengths.sum()))
    return (
        start,
        pa.concat_arrays([valid_ids, pa.nulls(n_docs - n_valid, pa.int64())]),
        lengths,
        ranks,
    )


def _resolve_shard_uri(vocabulary: DataFrame) -> str:
    """Derive the Arrow-compatible shard directory URI from the vocabulary's input files."""
    corpus_uri = vocabulary.inputFiles()[0].rsplit("/", 2)[0]
    return re.sub("^s3a:", "s3:", f"{corpus_uri}/shards")


def _write_shards(
    tokenized: DataFrame, id_to_rank: np.ndarray, shard_uri: str
) -> DataFrame:
    """Return the manifest DataFrame, which writes the shards as a side effect when evaluated.

    Writes are idempotent under retried or concurrent task attempts: a shard's name and content
    are determined by materialized rows, and it is moved to its final path only when complete.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, shard_dir = fs.FileSystem.from_uri(shard_uri)
        filesystem.create_dir(shard_dir)
        for run_start, chunks in groupby(_iter_contiguous_runs(batches), itemgetter(0)):
            name = f"{run_start:016d}.bin"
            tmp_path = f"{shard_dir}/.{uuid.uuid4().hex}"
            entries = []
            with filesystem.open_output_stream(tmp_path) as file:
                for rows, ids, lengths in chain.from_iterable(
                    _iter_blocks(chunk) for _, chunk in chunks
                ):
                    start = rows["start"][0].as_py()
                    block = pack_block(
                        start, rows["doc_id"], lengths, id_to_rank.take(ids)
                    )
                    entries.append(
                        (name, file.tell(), len(block), start, len(rows), len(ids))
                    )
                    file.write(block)
            filesystem.move(tmp_path, f"{shard_dir}/{name}")
            yield pa.record_batch(list(zip(*entries)), _MANIFEST_COLUMNS)

    return tokenized.sortWithinPartitions("start").mapInArrow(
        write_partition, _MANIFEST_SCHEMA
    )


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize every text, append ``end_id``, and write a new corpus at ``path``.

    A null or empty text is encoded as ``end_id`` alone. Duplicate rows are preserved; rows that
    share an id are ordered by a hash of their text, and null ids come last. Empty input produces
    no shards. ``path`` must also be accessible to Arrow: a shared disk, HDFS, S3 or GCS.
    """
    spark = docs.sparkSession
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    vocab_size = (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )
    with temporary_scratch_dir(spark, "tokens") as scratch_dir:
        tokenized = materialize(
            _tokenize_documents(docs, tokenizer_json, end_id), scratch_dir
        )
        counts = _count_token_frequencies(tokenized, vocab_size)
        rank_to_id = np.argsort(-counts, kind="stable")
        vocabulary = pa.table(
            {
                "rank": np.arange(vocab_size),
                "token_id": rank_to_id,
                "uses": counts[rank_to_id],
            }
        )
        spark.createDataFrame(vocabulary).coalesce(1).write.parquet(
            f"{path}/vocabulary"
        )
        shard_uri = _resolve_shard_uri(spark.read.parquet(f"{path}/vocabulary"))
        id_to_rank = np.argsort(rank_to_id).astype(TOKEN_TYPE)
        _write_shards(
            _with_start_offsets(tokenized), id_to_rank, shard_uri
        ).write.parquet(f"{path}/manifest")


def read_token_files(spark: SparkSession, path: str, packed: bool = False) -> DataFrame:
    """Read ``(doc_id, start, ids)`` for every document; ``start`` is its global token offset.

    ``ids`` is an array or, if ``packed``, a binary value of little-endian unsigned 32-bit integers.
    """
    vocabulary = spark.read.parquet(f"{path}/vocabulary")
    rank_to_id = (
        vocabulary.toArrow().sort_by("rank")["token_id"].to_numpy().astype("<i4")
    )
    shard_uri = _resolve_shard_uri(vocabulary)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, shard_dir = fs.FileSystem.from_uri(shard_uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with filesystem.open_input_file(f"{shard_dir}/{entry['file']}") as file:
                block = file.read_at(entry["size"], entry["offset"])
            start, doc_ids, lengths, ranks = unpack_block(block)
            flat_ids, doc_offsets = rank_to_id.take(ranks), offsets(lengths)
            if packed:
                ids = [
                    document.tobytes()
                    for document in np.split(flat_ids, doc_offsets[1:-1])
                ]
            else:
                ids = to_arrow_lists(flat_ids, doc_offsets)
            yield pa.record_batch(
                {"doc_id": doc_ids, "start": start + doc_offsets[:-1], "ids": ids}
            )

    manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{path}/manifest")
    n_partitions = max(
        spark.sparkContext.defaultParallelism, manifest.count() // _BLOCKS_PER_TASK
    )
    schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
    return manifest.repartition(n_partitions).mapInArrow(read_partition, schema)
