from collections import Counter
from hashlib import sha256
from unittest.mock import patch

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from cropclimate.llm import bpe, queries
from tests.llm.support import make_documents_df, make_edge_case_rows
from tests.support import collect_sorted


@pytest.fixture(scope="module")
def vocabulary():
    return queries.load_multilingual_vocabulary()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    encoding = tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


@given(
    st.text(
        st.characters(exclude_categories=["Cs", "Cn"]) | st.sampled_from("ea's 1.\n")
    )
)
@settings(database=None, deadline=None, max_examples=300)
def test_encode_word_matches_tiktoken(vocabulary, expected_ids, text):
    words = regex.findall(vocabulary.pattern, text)
    assert [i for word in words for i in vocabulary.encode_word(word)] == expected_ids(
        text
    )


@pytest.mark.parametrize("max_frequent_words", [0, 3, 1_000])
def test_edge_case_rows_round_trip(spark, vocabulary, expected_ids, max_frequent_words):
    encoded_df = bpe.encode(
        make_documents_df(spark, make_edge_case_rows()), vocabulary, max_frequent_words
    )
    actual = encoded_df.withColumn("decoded", bpe.decode("ids", vocabulary)).collect()
    assert Counter(
        (row.doc_id, tuple(row.ids), bytes(row.decoded)) for row in actual
    ) == Counter(
        (doc_id, tuple(expected_ids(text)), (text or "").encode())
        for doc_id, text in make_edge_case_rows()
    )


def test_counts_words_across_documents(spark, vocabulary):
    word_counts_df = bpe.word_uses(
        make_documents_df(spark, [(1, "a b b"), (2, "a b")]), vocabulary
    )
    assert collect_sorted(word_counts_df) == [(" b", 3), ("a", 2)]


def test_arrow_udfs_release_unused_memory(spark, vocabulary):
    docs = make_documents_df(spark, [(1, "a b b")])
    df_class = type(docs)
    with patch.object(
        df_class, "mapInArrow", autospec=True, side_effect=df_class.mapInArrow
    ) as mock_map:
        bpe.encode(docs, vocabulary)
    assert mock_map.called
    for (_, map_fn, _), _ in mock_map.call_args_list:
        with patch("pyarrow.default_memory_pool") as mock_pool:
            list(map_fn(iter([])))
        mock_pool().release_unused.assert_called_once()


def test_encode_reuses_shuffle_exchange(sample_docs, vocabulary):
    encoded_df = bpe.encode(sample_docs.filter("doc_id < 20"), vocabulary)
    encoded_df.collect()
    assert (
        "ReusedExchange" in encoded_df._jdf.queryExecution().executedPlan().toString()
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    rows = [(None,), ([None],), ([-1],), ([0, 10**6],), ([],), ([0, 0],)]
    decoded_df = spark.createDataFrame(rows, "ids array<int>").select(
        bpe.decode("ids", vocabulary)
    )
    assert [row[0] for row in decoded_df.collect()] == [
        None,
        None,
        None,
        None,
        b"",
        b"!!",
    ]


def test_handles_empty_input_and_null_text(spark, vocabulary):
    assert bpe.encode(make_documents_df(spark, []), vocabulary).isEmpty()
    assert bpe.encode(make_documents_df(spark, [(1, None)]), vocabulary).collect() == [
        (1, [])
    ]


def test_sample_digests_match_reference(spark, sample_dir, sample_docs, expected_ids):
    expected = []
    for doc_id, text in collect_sorted(sample_docs, "doc_id", "text"):
        ids = expected_ids(text)
        digests = (
            sha256(data.encode()).hexdigest()
            for data in (",".join(map(str, ids)), text)
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted(queries.bpe_round_trip(spark, sample_dir)) == expected


_SPLIT_PIECES = st.sampled_from(
    [*"'''   \n\t\x1c\xa0stmdé1.", "re", "ve", "ll", "l", "r"]
)


@given(st.lists(st.lists(_SPLIT_PIECES | st.characters(codec="utf-8")).map("".join)))
@settings(database=None, deadline=None, max_examples=500)
def test_batch_split_matches_per_text_regex(texts):
    expected = [regex.findall(bpe.SPLIT_PATTERN, text) for text in texts]
    assert bpe.split_words(texts).to_pylist() == expected


def test_split_words_respects_document_boundaries():
    texts = ["it'", "s  ", "", "we'r", "e ", "'ll'll x'sy ''s 's"]
    for pattern in (bpe.SPLIT_PATTERN, r"\S+"):
        expected = [regex.findall(pattern, text) for text in texts]
        assert bpe.split_words(texts, pattern).to_pylist() == expected
