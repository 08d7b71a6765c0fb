"""Queries that run each corpus operator on a data directory; all take ``(spark, data_dir)``.

The input tables are ``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages`` and
``conversations``. The ``TOKENIZER_DIR`` environment variable points to the vocabulary files.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count_distinct,
    crc32,
    expr,
    sha2,
    size,
    struct,
)

from cropclimate.llm import (
    bpe,
    decontamination,
    language,
    near_duplicates,
    quality,
    search,
    token_files,
    toxicity,
    urls,
)
from cropclimate.sources.folders import TableCatalog
from cropclimate.sources.scratch import create_scratch_dir

END_OF_DOCUMENT_ID = 1
URL_RULES = (
    urls.Rule(urls.ALLOW, "org", "/"),
    urls.Rule(urls.BLOCK, "example.org", "/es/"),
    urls.Rule(urls.BLOCK, "example.org", "/en/1"),
    urls.Rule(urls.ALLOW, "com", "/fr/"),
    urls.Rule(urls.BLOCK, "com", "/de/"),
)


def get_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def load_multilingual_vocabulary(tokenizer_dir: str | None = None) -> bpe.Vocabulary:
    """Load the multilingual byte-level BPE vocabulary."""
    return bpe.Vocabulary.from_rank_file(
        get_tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` assigns the row to ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity, holding out a fifth of the documents from all training."""
    catalog = TableCatalog(spark, data_dir)
    held_out = _in_fold(0, 5)
    docs = catalog.read("documents")
    language_model = language.fit_centroids(docs.filter(~held_out))
    scores = toxicity.score_toxicity(
        docs, catalog.read("labels").filter(~held_out), language_model
    )
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "language"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    docs = TableCatalog(spark, data_dir).read("documents")
    return bpe.encode(docs, load_multilingual_vocabulary(), with_decoded=True).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group and whether deduplication keeps it."""
    return near_duplicates.group_near_duplicates(
        TableCatalog(spark, data_dir).read("documents")
    )


def top_inner_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every twentieth vector, return the top 20 other vectors by quantized inner product."""
    embeddings = TableCatalog(spark, data_dir).read("embeddings")
    vectors = embeddings.select("vec_id", search.quantize("embedding").alias("vector"))
    return search.top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, leaked item count and highest-containment item."""
    catalog = TableCatalog(spark, data_dir)
    docs = catalog.read("documents")
    leaks = decontamination.find_leaks(docs, catalog.read("benchmark"))
    leak_stats = leaks.groupBy(col("doc_id").alias("leaked_into")).agg(
        count_distinct(struct("item_id")).alias("n_items"),
        F.max("containment").alias("containment"),
        F.min(struct(-col("containment"), "item_id"))["item_id"].alias("item_id"),
    )
    joined = docs.select("doc_id").join(
        leak_stats, expr("doc_id <=> leaked_into"), "left"
    )
    return joined.fillna(0, ["n_items", "containment"]).selectExpr(
        "doc_id", "n_items > 0 AS contaminated", "n_items", "containment", "item_id"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a quality model without labels and return each document's score and ``kept`` flag."""
    docs = TableCatalog(spark, data_dir).read("documents")
    return quality.score_quality(docs, quality.fit_quality(docs))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to host reputation."""
    pages = TableCatalog(spark, data_dir).read("pages")
    return urls.classify_urls(
        pages, urls.host_reputation(urls.label_pages(pages)), URL_RULES
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write binary token files and read back each document's offset, token count and checksum."""
    docs = TableCatalog(spark, data_dir).read("documents")
    path = create_scratch_dir(spark, "token-files")
    tokenizer_path = get_tokenizer_path("word_bpe_49k.json")
    token_files.write_token_files(docs, path, tokenizer_path, END_OF_DOCUMENT_ID)
    return token_files.read_token_files(spark, path, packed=True).select(
        "doc_id",
        "start",
        expr("octet_length(ids) DIV 4 AS n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language, holding out a third of the documents from all training."""
    docs = TableCatalog(spark, data_dir).read("documents")
    held_out = _in_fold(1, 3)
    predictions = language.identify_languages(
        docs, language.fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )
