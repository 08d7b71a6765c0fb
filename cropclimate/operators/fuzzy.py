"""An exact edit-distance join that uses signatures as blocking keys.

Two strings within two edits become equal once the edited positions are deleted from both. A
signature hashes the string left by one choice of deletions, so an equi-join on signatures finds
every matching pair with few false positives.
"""

from itertools import combinations, product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, levenshtein, lit, when

from cropclimate.sources.scratch import materialize

MAX_EDITS = 2

# A string of length n has about n^2/2 two-character deletions. Above this length, whole segments
# are deleted instead, which keeps the number of signatures constant.
_MAX_SHORT_TEXT_LENGTH = 40
_NUM_SEGMENTS = 8


def _rows(aliases: str, values: list[tuple[int, int]]) -> str:
    return f"inline(array({', '.join(map(str, values))})) AS ({aliases})"


def _character_signatures(texts: DataFrame) -> DataFrame:
    """Generate signatures by deleting any two characters; positions past the end are no-ops."""
    remainder = (
        "left(text, i - 1) || substr(text, i + 1, j - i - 1) || substr(text, j + 1)"
    )
    return (
        texts.selectExpr("*", "length(text) + 1 AS beyond")
        .selectExpr("*", "explode(sequence(1, beyond)) AS i")
        .selectExpr("*", "explode(sequence(least(i + 1, beyond), beyond)) AS j")
        .selectExpr(*texts.columns, f"xxhash64({remainder}) AS signature")
    )


def _segment_signatures(
    texts: DataFrame, length_deltas: list[tuple[int, int]]
) -> DataFrame:
    """Generate signatures by deleting any two segments, based on an even split of the match.

    ``length_deltas`` lists how much longer the two segments may be than in the matching string.
    """

    def offset(segment: str) -> str:
        return f"int(({segment}) * size DIV {_NUM_SEGMENTS})"

    prefix = f"left(text, {offset('i')})"
    middle = f"substr(text, {offset('i + 1')} + change_i + 1, {offset('j')} - {offset('i + 1')})"
    suffix = f"right(text, size - {offset('j + 1')})"
    return (
        texts.selectExpr("*", _rows("change_i, change_j", length_deltas))
        .selectExpr("*", "length(text) - change_i - change_j AS size")
        .selectExpr("*", _rows("i, j", list(combinations(range(_NUM_SEGMENTS), 2))))
        .selectExpr(
            *texts.columns,
            f"xxhash64(size, i, j, {prefix}, {middle}, {suffix}) AS signature",
        )
    )


def _signatures(texts: DataFrame) -> DataFrame:
    """Generate signatures for both join sides so that every matching pair shares at least one.

    Long strings that differ in only one or two segments all collide on the same signature. Where
    that skew would cost more than character signatures, the hot signature is dropped and its
    strings fall back to character signatures.
    """
    is_left = col("is_left")
    length = F.length("text")
    length_margin = when(is_left, 0).otherwise(MAX_EDITS)
    deltas = range(-MAX_EDITS, MAX_EDITS + 1)
    length_deltas = [
        pair for pair in product(deltas, deltas) if sum(map(abs, pair)) <= MAX_EDITS
    ]
    long_texts = texts.filter(length > _MAX_SHORT_TEXT_LENGTH - length_margin)
    short_texts = texts.filter(length <= _MAX_SHORT_TEXT_LENGTH + length_margin)
    by_segment = materialize(
        _segment_signatures(long_texts.filter(is_left), length_deltas).union(
            _segment_signatures(long_texts.filter(~is_left), [(0, 0)])
        )
    )
    min_side_count = "least(count_if(is_left), count_if(NOT is_left))"
    hot_keys = materialize(
        by_segment.groupBy("signature")
        .agg(
            expr(
                f"{min_side_count} > pow(max(length(text)), 2) / {_NUM_SEGMENTS} AS is_crowded"
            )
        )
        .filter("is_crowded")
    )
    skewed_texts = (
        by_segment.join(hot_keys, "signature", "semi").select(*texts.columns).distinct()
    )
    by_character = _character_signatures(short_texts.union(skewed_texts))
    return by_segment.join(hot_keys, "signature", "anti").unionByName(by_character)


def similar_texts(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``(left_id, right_id, distance)`` for all ``(id, text)`` pairs within two edits."""
    texts = left.withColumn("is_left", lit(True)).union(
        right.withColumn("is_left", lit(False))
    )
    signatures = _signatures(texts)
    probes = signatures.filter("is_left").selectExpr(
        "signature", "id AS left_id", "text AS left_text"
    )
    index = signatures.filter("NOT is_left").selectExpr(
        "signature", "id AS right_id", "text"
    )
    # Force a sort-merge join: size estimates ignore exploded signatures, so Spark might broadcast.
    return (
        probes.join(index.hint("merge"), "signature")
        .drop("signature")
        .distinct()
        .select(
            "left_id",
            "right_id",
            levenshtein("left_text", "text", MAX_EDITS).alias("distance"),
        )
        .filter("distance >= 0")
    )
