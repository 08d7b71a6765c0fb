from dataclasses import astuple

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from cropclimate.llm import convolution, queries, toxicity
from tests.llm.support import (
    make_documents_df,
    generate_random_words,
    make_edge_case_rows,
)
from tests.support import collect_sorted

WORDS = generate_random_words(1, 200)


def generate_text_with_phrases(rng, *phrases: str) -> str:
    words = list(rng.choice(WORDS, 6))
    for phrase in phrases:
        words.insert(rng.integers(len(words)), phrase)
    return " ".join(words)


def train_classifier(positive: str, negative: str, steps: int) -> convolution.Network:
    rng = np.random.default_rng(0)
    labels = np.arange(600) % 2
    texts = [
        generate_text_with_phrases(rng, positive if label else negative)
        for label in labels
    ]
    return convolution.train_network(
        list(map(convolution.table_rows, texts)), labels, steps
    )


@pytest.fixture(scope="module")
def network():
    # "zorg" is a synthetic toxic word used for testing.
    return train_classifier("zorg", "", steps=100)


def test_gradients_match_finite_differences(network):
    model = convolution.Network(*(param.astype(float) for param in astuple(network)))
    texts = [f"zorg {WORDS[0]} {WORDS[1]}", f"{WORDS[2]} zorgs"]
    labels = np.array([0, 1])
    windows = np.stack(
        [model.strongest_windows(convolution.table_rows(text)) for text in texts]
    )
    word_grads, dense_grads = model.gradients(windows, labels)
    embedding_grads = np.zeros_like(model.table)
    np.add.at(embedding_grads, windows, word_grads[..., None, :])

    def compute_loss() -> float:
        return np.logaddexp(0, model.forward(windows)[2] * (1 - 2 * labels)).mean()

    for param, grad in zip(
        vars(model).values(), [embedding_grads, *dense_grads], strict=True
    ):
        loss_before = compute_loss()
        param += 1e-7 * grad
        assert (compute_loss() - loss_before) / 1e-7 == pytest.approx(
            np.sum(grad**2), rel=1e-3
        )


def test_detects_toxic_word_anywhere_in_long_text(network):
    benign_words = WORDS * 100
    assert network.logit(" ".join(benign_words)) < 0
    for index in (0, 8_191, 8_192, len(benign_words)):
        assert (
            network.logit(
                " ".join([*benign_words[:index], "ZORG!", *benign_words[index:]])
            )
            > 0
        )


def test_wider_filters_learn_word_order():
    network = train_classifier("go away", "away go", steps=800)
    rng = np.random.default_rng(1)
    for phrase, sign in (("go away", 1), ("away go", -1)):
        logits = np.array(
            [network.logit(generate_text_with_phrases(rng, phrase)) for _ in range(50)]
        )
        assert np.mean(sign * logits > 0) > 0.9


def test_calibrates_threshold_per_language(spark):
    df = spark.range(400).selectExpr(
        "id AS doc_id",
        "if(id < 200, 'loud', 'quiet') AS language",
        "id % 2 AS toxic",
        "double(if(id < 200, 1, -3) + id % 2 * 2) AS logit",
    )
    logits_df = df.drop("toxic")
    labels_df = df.select("doc_id", "toxic")
    thresholds = toxicity.calibrate_thresholds(logits_df, labels_df)
    assert 1 < thresholds["loud"] <= 3 and -3 < thresholds["quiet"] <= -1
    scores_df = toxicity.apply_thresholds(logits_df, thresholds)
    assert collect_sorted(scores_df, "doc_id", "predicted") == collect_sorted(labels_df)


def test_held_out_rows_are_scored_accurately_without_leakage(
    spark, sample_dir, sample_docs, sample_labels, tmp_path
):
    scores_df = queries.toxicity_scores(spark, sample_dir)
    held_out_pdf = scores_df.join(sample_labels, "doc_id").where("held_out").toPandas()
    assert held_out_pdf[held_out_pdf.toxic == 1].predicted.mean() >= 0.5
    assert held_out_pdf[held_out_pdf.toxic == 0].predicted.mean() < 0.05

    is_held_out = "crc32(string(doc_id)) % 5 = 0"
    flipped_df = sample_labels.withColumn(
        "toxic", expr(f"if({is_held_out}, 1 - toxic, toxic)")
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    masked_lang_df = sample_docs.withColumn(
        "lang", expr(f"if({is_held_out}, 'xx', lang)")
    )
    masked_lang_df.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted(
        queries.toxicity_scores(spark, str(tmp_path))
    ) == collect_sorted(scores_df)


def test_scores_edge_case_rows(spark, language_model):
    labels = [
        (0, 1),
        (1, 0),
        (4, 0),
        (4, 1),
        (4, 1),
        (5, None),
        (8, 0),
        (None, 1),
        (999, 1),
    ]
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int").withColumn(
        "text", lit(0)
    )
    rows = toxicity.score_toxicity(
        make_documents_df(spark, make_edge_case_rows()), labels_df, language_model
    ).collect()
    assert len(rows) == len(make_edge_case_rows())
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert len({row.score for row in rows if row.doc_id in (0, 1, 2)}) == 1


def test_predicts_non_toxic_without_labels(spark, language_model):
    labels_df = spark.createDataFrame([], "doc_id long, toxic int")
    for rows, expected in (([], []), ([(1, "words")], [(1, 0)])):
        scores_df = toxicity.score_toxicity(
            make_documents_df(spark, rows), labels_df, language_model
        )
        assert collect_sorted(scores_df, "doc_id", "predicted") == expected
