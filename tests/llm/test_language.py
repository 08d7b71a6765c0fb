from collections import Counter

from pyspark.sql.functions import max_by

from cropclimate.llm import language, queries
from tests.llm.support import (
    make_documents_df,
    generate_random_words,
    make_edge_case_rows,
)
from tests.support import get_physical_plan, collect_sorted


def test_identifies_language_of_held_out_documents(
    spark, sample_dir, sample_docs, sample_labels
):
    predictions_df = queries.document_languages(spark, sample_dir).join(
        sample_docs, "doc_id"
    )
    held_out = (
        predictions_df.join(sample_labels, "doc_id", "left")
        .where("held_out")
        .toPandas()
    )
    assert 250 < len(held_out) < 420 and held_out.score.between(0, 1).all()
    assert (held_out.lang_pred == held_out.lang).mean() > 0.98
    assert held_out[held_out.quality == 1].rejected.mean() < 0.02


def test_each_language_has_multiple_centroids(language_model):
    assert min(Counter(language_model.languages).values()) > 1


def test_unknown_languages_are_rejected(spark, sample_docs, language_model):
    unknown_texts = [
        " ".join(generate_random_words(1, 80, alphabet))
        for alphabet in ("kuyvjaäo", "абвгдежз")
    ]
    known_text = sample_docs.where("doc_id = 0").first().text
    docs = make_documents_df(spark, enumerate([known_text, *unknown_texts]))
    filtered_df = language.filter_known_languages(docs, language_model)
    assert collect_sorted(filtered_df) == collect_sorted(docs.where("doc_id = 0"))
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_prediction_uses_full_text(sample_docs, language_model):
    longest_texts = dict(
        sample_docs.groupBy("lang").agg(max_by("text", "n_chars")).collect()
    )
    assert (
        language_model.predict_text(longest_texts["en"][:1_000] + longest_texts["de"])[
            0
        ]
        == "de"
    )


def test_calibration_predicts_each_text_once(spark):
    prediction_count = spark.sparkContext.accumulator(0)

    class CountingModel(language.LanguageModel):
        def predict_text(self, text):
            prediction_count.add(1)
            return super().predict_text(text)

    docs = make_documents_df(spark, [(1, "some words"), (2, "other words"), (3, "123")])
    model = CountingModel(**vars(language.fit_centroids(docs)))
    assert language.calibrate_rejection(model, docs).least_similarity.keys() == {"en"}
    assert prediction_count.value == 3


def test_handles_edge_case_rows(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    predictions = language.identify_languages(
        docs, language.fit_languages(docs)
    ).collect()
    for (doc_id, text), row in zip(make_edge_case_rows(), predictions, strict=True):
        if any(map(str.isalpha, text or "")):
            assert row[:2] == (doc_id, "en") and 0 < row.score <= 1
        else:
            assert tuple(row) == (doc_id, "und", 0.0, True)


def test_empty_model_rejects_only_texts_without_letters(spark):
    for training_rows in ([], [(1, "123")]):
        model = language.fit_languages(make_documents_df(spark, training_rows))
        predictions_df = language.identify_languages(
            make_documents_df(spark, [(1, "words"), (2, "?")]), model
        )
        assert collect_sorted(predictions_df) == [
            (1, "und", 0.0, False),
            (2, "und", 0.0, True),
        ]
    assert language.identify_languages(make_documents_df(spark, []), model).isEmpty()
