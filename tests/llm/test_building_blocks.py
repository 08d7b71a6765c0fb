import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from cropclimate.llm import frames, varint
from cropclimate.llm.arrays import slices_by_weight
from cropclimate.llm.words import MinHashPermutations, Words, hash_shingles
from tests.llm.support import generate_random_words
from tests.support import get_physical_plan, collect_sorted

NUMBERS = st.sampled_from([8, 16, 24, 32]).flatmap(
    lambda bits: st.integers(0, 2**bits - 1)
)


def test_varint_layout():
    encoded = varint.encode(np.array([1, 256, 65_536, 2**32 - 1, 7]))
    assert encoded == bytes.fromhex("e4 00  01 0001 000001 ffffffff 07")


@given(st.lists(NUMBERS))
@settings(database=None, deadline=None)
def test_varint_round_trip(numbers):
    encoded = varint.encode(np.array(numbers, np.uint32))
    assert varint.decode(encoded, len(numbers)).tolist() == numbers


def test_varint_rejects_truncated_input():
    with pytest.raises(ValueError):
        varint.decode(varint.encode(np.array([1, 300]))[:-1], 2)


def test_slices_respect_weight_limit_and_cover_all_items():
    actual = list(slices_by_weight(np.array([2, 3, 9, 0, 5, 1]), 5))
    assert actual == [slice(0, 2), slice(2, 3), slice(3, 5), slice(5, 6)]


def test_word_hashes_depend_on_character_order_not_word_position():
    hashes = Words.between_spaces("ab ba\tAB É é\xa0x").hashes()
    assert len(hashes) == 5 and hashes[0] == hashes[2] and len(set(hashes)) == 4
    words = Words.alphanumeric("«Hello», hell-hello")
    assert words.hashes(4).tolist() == [words.hashes()[1]] * 3


def test_minhash_estimates_jaccard_similarity():
    hashes = hash_shingles(
        Words.alphanumeric(" ".join(generate_random_words(1, 4_004))).hashes()
    )
    permutations = MinHashPermutations(2_000)
    similarity = np.mean(
        permutations.minima(hashes[:3_500]) == permutations.minima(hashes[500:])
    )
    assert similarity == pytest.approx(0.75, abs=0.04)


def test_training_sample_is_bounded_and_independent_of_partitioning(spark):
    df = spark.range(3_000).selectExpr(
        "id % 2 AS label", "if(id < 999, 'hot', hex(id)) AS text"
    )
    sampled_rows = collect_sorted(frames.sample_training_texts(df, 50, 10_000))
    assert len(sampled_rows) == len(set(sampled_rows)) == 100
    assert sampled_rows == collect_sorted(
        frames.sample_training_texts(df.repartition(5), 50, 10_000)
    )
    label_bytes_df = (
        frames.sample_training_texts(df, 50, 60)
        .groupBy("label")
        .agg(F.sum(length("text")))
    )
    assert all(50 < size <= 60 for _, size in label_bytes_df.collect())


def test_broadcasts_only_small_lookup_tables(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 10)
    small_df, large_df = (
        frames.broadcast_if_small(spark.range(size)) for size in (10, 11)
    )
    assert "BroadcastHashJoin" in get_physical_plan(
        spark.range(99).join(small_df, "id")
    )
    assert "SortMergeJoin" in get_physical_plan(spark.range(99).join(large_df, "id"))


def test_limits_arrow_batch_size_without_splitting_rows(spark):
    def compute_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch(
                {"size": [sum(map(len, frames.iter_texts(batch["text"])))]}
            )

    session = spark.newSession()
    frames.limit_arrow_batches(session, 10_000)
    texts_df = session.range(0, 100, 1, 1).selectExpr(
        "repeat('a', if(id = 0, 50000, 1000)) AS text"
    )
    sizes = [
        row.size
        for row in texts_df.mapInArrow(compute_batch_sizes, "size long").collect()
    ]
    assert sum(sizes) == 149_000 and sizes[0] == 50_000 and max(sizes[1:]) <= 11_000


def test_preserves_configured_arrow_batch_size(spark):
    session = spark.newSession()
    session.conf.set(frames.ARROW_BATCH_SETTING, "32m")
    frames.limit_arrow_batches(session)
    assert session.conf.get(frames.ARROW_BATCH_SETTING) == "32m"


def test_compact_storage_writes_at_most_one_file_per_core(spark):
    num_cores = spark.sparkContext.defaultParallelism
    counts_df = (
        spark.range(5_000).repartition(4 * num_cores, "id").groupBy("id").count()
    )
    compacted_df = frames.stored_compactly(counts_df)
    assert len(compacted_df.inputFiles()) <= num_cores
    assert sorted(compacted_df.collect()) == [(number, 1) for number in range(5_000)]
