"""Corpus pipeline: language ID, quality filtering, deduplication, decontamination and BPE.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the previous stage's full output. All but the last only filter rows and preserve every column.
Handling of nulls, ties and duplicates is documented on the operator that each stage calls.
Stages may run as separate applications, so each sets its session's Arrow batch size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2, size

from cropclimate.llm import bpe, decontamination, language, near_duplicates, quality
from cropclimate.llm.frames import limit_arrow_batches, materialize
from cropclimate.llm.queries import load_multilingual_vocabulary
from cropclimate.sources.folders import TableCatalog


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language in ``lang``."""
    limit_arrow_batches(spark)
    return language.filter_known_languages(docs, language.fit_languages(docs))


def keep_good_prose(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that have no words or are rejected by a quality model fitted on ``docs``."""
    limit_arrow_batches(spark)
    return quality.filter_by_quality(docs, quality.fit_quality(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest ID in each group."""
    limit_arrow_batches(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    limit_arrow_batches(spark)
    return decontamination.drop_contaminated(
        docs, TableCatalog(spark, sf_dir).read("benchmark")
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row into ``(doc_id, ids, n_tokens, decoded_sha256)``; null text has no IDs.

    The hash covers the decoded bytes, so comparing it with the text's hash checks the round trip.
    """
    limit_arrow_batches(spark)
    encoded = bpe.encode(docs, load_multilingual_vocabulary(), with_decoded=True)
    return encoded.select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality", keep_good_prose),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet."""
    docs = TableCatalog(spark, sf_dir).read("documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
