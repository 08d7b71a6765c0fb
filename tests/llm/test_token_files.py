import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from cropclimate.llm import queries, token_files
from cropclimate.llm.tokenizing import TOKEN_TYPE, TextEncoder
from tests.llm.support import make_documents_df, make_edge_case_rows
from tests.support import collect_sorted


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def tokenizer_file(request):
    return queries.get_tokenizer_path(request.param)


def load_reference_encoder(tokenizer_file: str):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_word_cache_preserves_token_ids(tokenizer_file):
    encoder = TextEncoder(Path(tokenizer_file).read_text(encoding="utf-8"))
    reference_encoder = load_reference_encoder(tokenizer_file)

    @given(
        st.text(st.characters(codec="utf-8") | st.sampled_from("aΣ's 1.\n\xa0\u0301"))
    )
    @settings(database=None, deadline=None, max_examples=300)
    def assert_matches_reference(text):
        assert np.frombuffer(
            encoder.encode([text])[0], TOKEN_TYPE
        ).tolist() == reference_encoder(text)

    assert_matches_reference()


def test_edge_case_rows_round_trip_in_order(spark, tmp_path, tokenizer_file):
    path = tmp_path / "a corpus"
    reference_encoder = load_reference_encoder(tokenizer_file)
    docs_df = make_documents_df(spark, make_edge_case_rows()[::-1])
    token_files.write_token_files(docs_df, str(path), tokenizer_file, end_id=70_000)
    rows = token_files.read_token_files(spark, str(path)).orderBy("start").collect()
    assert [row.doc_id for row in rows] == [
        doc_id for doc_id, _ in make_edge_case_rows()
    ]
    assert [row.start for row in rows] == [
        0,
        *accumulate(len(row.ids) for row in rows[:-1]),
    ]
    assert Counter((row.doc_id, *row.ids) for row in rows) == Counter(
        (doc_id, *reference_encoder(text), 70_000)
        for doc_id, text in make_edge_case_rows()
    )
    token_count = sum(len(row.ids) for row in rows)
    assert (
        sum(file.stat().st_size for file in (path / "shards").iterdir())
        < 1.3 * token_count
    )
    with pytest.raises(AnalysisException, match="already exists"):
        token_files.write_token_files(
            docs_df.limit(1), str(path), tokenizer_file, end_id=1
        )


def test_empty_table_round_trips(spark, tmp_path, tokenizer_file):
    token_files.write_token_files(
        make_documents_df(spark, []), str(tmp_path), tokenizer_file, end_id=1
    )
    assert token_files.read_token_files(spark, str(tmp_path)).isEmpty()


def test_rejects_corrupt_block():
    block = token_files.pack_block(5, pa.array([7]), np.array([2]), np.array([1, 300]))
    assert token_files.unpack_block(block)[3].tolist() == [1, 300]
    # Deliberately corrupt the last byte.
    with pytest.raises(ValueError, match="damaged"):
        token_files.unpack_block(block[:-1] + b"\x09")


def test_sample_checksums_match_across_multiple_files(spark, sample_dir, sample_docs):
    reference_encoder = load_reference_encoder(
        queries.get_tokenizer_path("word_bpe_49k.json")
    )
    expected, offset = [], 0
    for doc_id, text in collect_sorted(sample_docs, "doc_id", "text"):
        ids = np.array([*reference_encoder(text), 1], "<u4")
        expected.append((doc_id, offset, len(ids), zlib.crc32(ids)))
        offset += len(ids)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    session.conf.set("spark.sql.files.minPartitionNum", "3")
    assert (
        collect_sorted(queries.token_file_round_trip(session, sample_dir)) == expected
    )


def test_word_is_cached_once_regardless_of_case_and_punctuation():
    path = queries.get_tokenizer_path("word_bpe_49k.json")
    cache = {}
    texts = ["Rain, rain. RAIN", "", "rain, Rain."]
    encoded = TextEncoder(Path(path).read_text(encoding="utf-8"), cache).encode(texts)
    expected = list(map(load_reference_encoder(path), texts))
    assert [np.frombuffer(ids, TOKEN_TYPE).tolist() for ids in encoded] == expected
    assert set(cache) == {b"rain", b",", b"."}


def test_token_ids_match_reference_across_unicode_scripts():
    path = queries.get_tokenizer_path("word_bpe_49k.json")
    chars = map(
        chr, [*range(0x530), *range(0x3040, 0x3100), *range(0x4E00, 0xA000, 37)]
    )
    texts = [f"{c} a{c}{c}. B{c},{c}" for c in chars]
    texts += ["<|ENDOFTEXT|> a<|endoftext|>.", "J̌. it's. a.'s 1.5)", "a.́"]
    encoded = TextEncoder(Path(path).read_text(encoding="utf-8")).encode(texts)
    expected = list(map(load_reference_encoder(path), texts))
    assert [np.frombuffer(ids, TOKEN_TYPE).tolist() for ids in encoded] == expected
