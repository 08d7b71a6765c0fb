import pytest

from cropclimate.llm import language


@pytest.fixture(scope="session")
def sample_docs(spark, sample_dir):
    return spark.read.parquet(f"{sample_dir}/documents.parquet")


@pytest.fixture(scope="session")
def sample_labels(spark, sample_dir):
    return spark.read.parquet(f"{sample_dir}/labels.parquet")


@pytest.fixture(scope="session")
def language_model(sample_docs):
    return language.fit_languages(sample_docs)
