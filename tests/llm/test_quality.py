import numpy as np
import pytest

from cropclimate.llm import heuristics, quality, queries
from tests.llm.support import make_documents_df, make_edge_case_rows
from tests.support import get_physical_plan


def test_expectation_maximisation_recovers_true_accuracies():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.85, 0.8, 0.7, 0.6, 0.55])
    y_true = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    votes = np.where(rng.random((50_000, 7)) < accuracies, y_true, -y_true)
    votes *= rng.random(votes.shape) < 0.8
    model = quality.fit_label_model(*np.unique(votes, axis=0, return_counts=True))
    assert model.accuracies == pytest.approx(accuracies, abs=0.015)
    assert model.good_share == pytest.approx(0.7, abs=0.015)
    model_preds = model.posterior(votes) > 0.5
    majority_preds = votes.sum(axis=1) >= 0
    assert np.mean(model_preds == (y_true[:, 0] > 0)) > np.mean(
        majority_preds == (y_true[:, 0] > 0)
    )


def test_text_profile_matches_hand_computed_values():
    profile = heuristics.read_text("go go Go!\n$5 now.\n$5 now.").profile
    assert profile.words == 7
    assert profile.letter_share == pytest.approx(12 / 19)
    assert profile.symbol_rate == profile.top_word_share == pytest.approx(2 / 7)
    assert profile.stutter_share == profile.exclamation_rate == pytest.approx(1 / 7)
    assert profile.repeated_line_share == pytest.approx(1 / 3)
    assert profile.finished_line_share == pytest.approx(2 / 3)


def test_scores_agree_with_held_out_labels(spark, sample_dir, sample_labels):
    scores = (
        queries.quality_scores(spark, sample_dir)
        .join(sample_labels, "doc_id")
        .toPandas()
    )
    assert scores[scores.quality == 1].kept.mean() > 0.99
    assert scores[scores.quality == 0].kept.mean() < 0.05


def test_filter_retains_high_quality_corpus(sample_docs, sample_labels):
    clean_df = sample_docs.join(sample_labels.where("quality = 1"), "doc_id", "semi")
    model = quality.fit_quality(clean_df)
    assert quality.filter_by_quality(clean_df, model).count() >= 0.99 * clean_df.count()
    assert "Exchange" not in get_physical_plan(
        quality.filter_by_quality(sample_docs, model)
    )


def test_handles_edge_case_rows(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    model = quality.fit_quality(docs)
    scored_rows = quality.score_quality(docs, model).collect()
    for (doc_id, text), row in zip(make_edge_case_rows(), scored_rows, strict=True):
        assert row.doc_id == doc_id
        assert 0 < row.score <= 1 if (text or "").strip() else row[1:] == (0.0, False)
    filtered_rows = quality.filter_by_quality(docs, model).collect()
    assert filtered_rows == [
        doc for doc, row in zip(docs.collect(), scored_rows) if row.kept
    ]


def test_handles_empty_input(spark):
    docs = make_documents_df(spark, [])
    model = quality.fit_quality(docs)
    assert (
        quality.score_quality(docs, model).isEmpty()
        and model.score_text("words") == 0.5
    )
