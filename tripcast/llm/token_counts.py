"""Exact single-pass token statistics, based on a length histogram and its suffix sums.

Document counts are pre-aggregated by token length before the shuffle. The histogram has at most
``sqrt(2 * total tokens) + 1`` rows, and all statistics derive from it without rereading the texts.
"""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    when,
    zeroifnull,
)

from tripcast.functions.constants import array_literal
from tripcast.llm.bpe import Tokenizer, with_token_counts
from tripcast.sources.storage import materialize

# Cumulative sums run per length bucket, so the unpartitioned window sees only one row per bucket.
_LENGTH_BUCKET_WIDTH = 4096


def length_histogram(
    docs: DataFrame, tokenizer: Tokenizer, column: str = "text"
) -> DataFrame:
    """Return one row per length ``n_tokens``, with ``n_docs`` and the ``suffix_sums`` columns.

    Null and empty texts have length 0, long texts are not truncated, and rows are not
    deduplicated. Empty input returns no rows. Only ``column`` is read.
    """
    lengths = with_token_counts(docs.select(col(column).alias("text")), tokenizer)
    return suffix_sums(
        materialize(lengths.groupBy("n_tokens").agg(count("*").alias("n_docs")))
    )


def suffix_sums(counts: DataFrame) -> DataFrame:
    """Add reverse cumulative sums to a table of ``n_docs`` per unique ``n_tokens``.

    ``docs_at_least`` counts the documents of this length or longer, and ``tokens_at_least`` counts
    their tokens. ``truncated_tokens`` is the corpus size after truncating every document to this
    length. ``total_docs`` and ``total_tokens`` are the same in all rows.
    """
    bucketed = counts.selectExpr(
        "n_tokens",
        "n_docs AS docs",
        "n_docs * n_tokens AS tokens",
        f"n_tokens DIV {_LENGTH_BUCKET_WIDTH} AS band",
    )
    bucket_window = Window.partitionBy("band").orderBy(desc("n_tokens"))
    offset_window = Window.orderBy(desc("band")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    measures = ("docs", "tokens")
    bucket_totals = bucketed.groupBy("band").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    bucket_totals = bucket_totals.select(
        "band",
        *(
            zeroifnull(F.sum(name).over(offset_window)).alias(f"{name}_above")
            for name in measures
        ),
        *(expr(f"sum({name}) OVER () AS total_{name}") for name in measures),
    )
    suffix_sum_cols = {
        f"{name}_at_least": F.sum(name).over(bucket_window) + col(f"{name}_above")
        for name in measures
    }
    return (
        bucketed.join(bucket_totals, "band")
        .withColumns(suffix_sum_cols)
        .selectExpr(
            "n_tokens",
            "docs AS n_docs",
            *suffix_sum_cols,
            "total_tokens - tokens_at_least + n_tokens * docs_at_least AS truncated_tokens",
            "total_docs",
            "total_tokens",
        )
    )


def corpus_totals(histogram: DataFrame) -> DataFrame:
    """Return one row with total ``n_docs`` and ``n_tokens``; both are 0 for an empty corpus."""
    return histogram.agg(
        zeroifnull(F.max("docs_at_least")).alias("n_docs"),
        zeroifnull(F.max("tokens_at_least")).alias("n_tokens"),
    )


def matching_quantiles(probabilities: Sequence[float]) -> Column:
    """Return the ``probabilities`` whose quantile equals the current histogram row's length.

    The p-quantile is the smallest length whose cumulative fraction of documents is at least p.
    """
    if not all(0 <= p <= 1 for p in probabilities):
        raise ValueError(f"shares must lie between 0 and 1: {list(probabilities)}")
    decimals = array(
        *(lit(Decimal(str(p))).cast("decimal(16, 15)") for p in probabilities)
    )
    n_shorter = col("total_docs") - col("docs_at_least")

    def matches_row(p: Column) -> Column:
        rank = greatest(ceil(p * col("total_docs")), lit(1))
        return (rank > n_shorter) & (rank <= n_shorter + col("n_docs"))

    return F.filter(decimals, matches_row).cast("array<double>")


def length_quantiles(histogram: DataFrame, probabilities: Sequence[float]) -> DataFrame:
    """Return the ``n_tokens`` quantile per probability (``share``); no rows for an empty corpus."""
    return histogram.select(
        explode(matching_quantiles(probabilities)).alias("share"), "n_tokens"
    )


def truncated_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Count truncated documents, kept tokens and lost tokens for each ``context_limit``.

    A limit does not have to appear in the histogram. An empty corpus returns no rows.
    """
    if any(limit < 0 for limit in limits):
        raise ValueError(f"context limits cannot be negative: {list(limits)}")

    def sum_over_limit(suffix_sum_col: str) -> Column:
        return zeroifnull(
            F.max(when(expr("n_tokens > context_limit"), col(suffix_sum_col)))
        )

    lost_tokens = sum_over_limit("tokens_at_least") - col(
        "context_limit"
    ) * sum_over_limit("docs_at_least")
    return (
        histogram.withColumn(
            "context_limit", explode(array_literal(set(limits), "bigint"))
        )
        .groupBy("context_limit")
        .agg(
            sum_over_limit("docs_at_least").alias("n_truncated"),
            (F.max("total_tokens") - lost_tokens).alias("kept_tokens"),
            lost_tokens.alias("lost_tokens"),
        )
    )
