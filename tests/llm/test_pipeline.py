import shutil

from pyspark.sql.functions import sha2

import corpus_pipeline
from cropclimate.llm import bpe, queries
from cropclimate.llm.frames import materialize
from tests.llm.support import (
    make_documents_df,
    generate_random_words,
    make_edge_case_rows,
)
from tests.support import collect_sorted


def test_each_filter_removes_its_injected_document(
    spark, sample_dir, sample_docs, sample_labels
):
    clean_df = sample_docs.join(sample_labels.filter("quality = 1"), "doc_id", "semi")
    first_doc, second_doc = clean_df.filter("n_chars > 3000").orderBy("doc_id").take(2)
    benchmark_text = spark.read.parquet(f"{sample_dir}/benchmark.parquet").first().text
    # Inject one deliberately corrupted document per filter stage.
    injected_docs = {
        5_000: " ".join(generate_random_words(1, 80, "абвгдежз")),
        5_001: first_doc.text.upper().replace(" ", "!! "),
        5_002: f"{first_doc.text} And the end.",
        -1: f"{second_doc.text}\n{benchmark_text}",
    }
    rows = [
        *collect_sorted(sample_docs, "doc_id", "text"),
        *injected_docs.items(),
        *make_edge_case_rows(),
    ]
    docs = make_documents_df(spark, rows)
    remaining_ids = list(injected_docs)
    *filters, (_, encode) = corpus_pipeline.STAGES
    for _, stage in filters:
        before = set(docs.collect())
        docs = materialize(stage(spark, docs, sample_dir))
        after = set(docs.collect())
        assert after < before and len(after) > 0.8 * len(before)
        remaining_ids.pop(0)
        assert {row.doc_id for row in after} & injected_docs.keys() == set(
            remaining_ids
        )
    decoded = (
        bpe.decode("ids", queries.load_multilingual_vocabulary())
        .cast("string")
        .alias("text")
    )
    encoded_df = encode(spark, docs, sample_dir)
    assert collect_sorted(encoded_df, "doc_id", decoded) == collect_sorted(
        docs, "doc_id", "text"
    )
    digest = sha2("text", 256).alias("decoded_sha256")
    assert collect_sorted(encoded_df, "doc_id", "decoded_sha256") == collect_sorted(
        docs, "doc_id", digest
    )


def test_returns_empty_result_when_all_documents_are_filtered_out(
    spark, sample_dir, tmp_path
):
    make_documents_df(spark, [(1, None), (None, "")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    shutil.copy(f"{sample_dir}/benchmark.parquet", tmp_path)
    result_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        result_df.columns == ["doc_id", "ids", "n_tokens", "decoded_sha256"]
        and result_df.isEmpty()
    )
