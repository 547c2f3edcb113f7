"""Document quality rules and host-level quality scoring.

A host's failure rate is noisy when it has few documents, so rates are shrunk towards the corpus rate using a beta
prior fitted to the between-host variance (empirical Bayes).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    split,
    sqrt,
    transform,
    when,
)

from spintally.llm.tables import join_by_size, materialize_with_size, coalesce_empty
from spintally.scratch import materialize

# Words are delimited by ASCII whitespace only: space, and tab through carriage return.
WORD = r"\S+"
SYMBOL = r"[#*$%&|<>]"

# Failing any of these rejects a document. The other rules only affect its host's failure rate.
BASE_RULES = ("too_short", "repetitive")

# Minimum and maximum prior strength, as an equivalent number of documents.
PRIOR_STRENGTHS = (4.0, 1000.0)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the document and host quality checks."""

    min_words: int = 50
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_dup_line_share: float = 0.3
    mean_word_chars: tuple[int, int] = (3, 10)
    max_host_failure_rate: float = 0.5

    def rules(self) -> dict[str, Column]:
        """Map each rule name to a predicate on the text metrics that is true when a document fails the rule."""
        n_words, (min_chars, max_chars) = col("n_words"), self.mean_word_chars
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * col("n_repeat_words")
            > self.max_repeat_percent * n_words,
            "symbol_heavy": col("n_symbols") > self.max_symbols_per_word * n_words,
            "repeats_lines": col("n_dup_lines")
            > self.max_dup_line_share * col("n_lines"),
            "odd_word_length": ~col("word_chars").between(
                min_chars * n_words, max_chars * n_words
            ),
        }


@dataclass(frozen=True)
class QualityResult:
    """Per-document quality results and per-host statistics."""

    documents: DataFrame
    hosts: DataFrame


def evaluate_quality(
    docs_df: DataFrame,
    host_col: Column | str = "source",
    thresholds: QualityThresholds = QualityThresholds(),
) -> QualityResult:
    """Compute document metrics, score hosts, and flag which documents are ``kept``.

    A document is kept unless it is ``base_failed`` or its host is blocked; see :func:`score_hosts`. Null text is
    treated as empty and fails ``too_short``. Documents with a null host skip the host check. Every input row,
    including duplicates and null ids, produces one result and counts towards its host. Extra columns are ignored,
    and empty input gives empty output.
    """
    rules = thresholds.rules()
    checked_df = materialize(
        compute_text_metrics(docs_df, host_col), "text-measures"
    ).withColumns(rules)
    host_scores = materialize_with_size(
        score_hosts(checked_df, thresholds), "host-verdicts"
    )
    joined_df = join_by_size(checked_df, host_scores, "host", "left").withColumns(
        {
            "base_failed": _any_of(BASE_RULES),
            "host_blocked": coalesce("host_blocked", lit(False)),
        }
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    is_kept = (~col("base_failed") & ~col("host_blocked")).alias("kept")
    reason_cols = [*rules, "host", "host_failure_rate", "host_blocked"]
    return QualityResult(
        joined_df.select("doc_id", *metric_cols, "base_failed", is_kept, *reason_cols),
        host_scores.rows,
    )


def compute_text_metrics(docs_df: DataFrame, host_col: Column | str) -> DataFrame:
    """Compute metrics over each document's full text, in O(n log n) time and without a shuffle.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts words covered
    by a word trigram that occurs more than once.
    """
    text = coalesce_empty("text")
    words = col("words")
    trigrams = col("windows")
    tokenized_df = docs_df.select(
        "doc_id",
        (col(host_col) if isinstance(host_col, str) else host_col).alias("host"),
        regexp_extract_all(text, lit(WORD), 0).alias("words"),
        F.filter(split(text, "\n"), lambda line: line.rlike(WORD)).alias("lines"),
        regexp_count(text, lit(SYMBOL)).alias("n_symbols"),
    )

    # Sorting makes equal trigrams adjacent. The last two in the text are null-padded and never match.
    fields = ("first", "second", "third")
    shifted_words = [
        F.slice(words, start, F.size(words)).alias(field)
        for start, field in enumerate(fields, 1)
    ]
    sorted_trigrams = sort_array(
        arrays_zip(*shifted_words, sequence(lit(0), F.size(words)).alias("at"))
    )

    def get_duplicate_positions(trigram: Column, index: Column) -> Column:
        first_eq, second_eq, third_eq = (
            trigram[field] == get(trigrams, index + 1)[field] for field in fields
        )
        return when(
            third_eq & second_eq & first_eq,
            array(trigram["at"], get(trigrams, index + 1)["at"]),
        )

    duplicate_starts = flatten(
        array_compact(transform(trigrams, get_duplicate_positions))
    )
    metrics = {
        "n_words": F.size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": col("n_symbols"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(array_distinct("lines")),
        "n_repeat_words": F.size(
            array_distinct(
                flatten(transform(duplicate_starts, lambda pos: sequence(pos, pos + 2)))
            )
        ),
    }
    metric_cols = (metric.cast("long").alias(name) for name, metric in metrics.items())
    return tokenized_df.withColumn("windows", sorted_trigrams).select(
        "doc_id", "host", *metric_cols
    )


def score_hosts(checked_df: DataFrame, thresholds: QualityThresholds) -> DataFrame:
    """Return each host's document count, per-rule and overall failure counts, and smoothed ``host_failure_rate``.

    A host is blocked if that rate exceeds the threshold and is over two standard deviations above the corpus rate.
    """
    rules = list(thresholds.rules())
    failure_aggs = [
        count_if(_any_of(rules)).alias("failing"),
        *(count_if(rule).alias(f"n_{rule}") for rule in rules),
    ]
    by_host = checked_df.filter(col("host").isNotNull()).groupBy("host")
    host_counts_df = materialize(
        by_host.agg(count("*").alias("documents"), *failure_aggs), "host-tallies"
    )

    corpus_rate, prior_strength = fit_beta_prior(host_counts_df)
    posterior_strength = col("documents") + prior_strength
    rate = (col("failing") + corpus_rate * prior_strength) / posterior_strength
    stddev = sqrt(rate * (1 - rate) / (posterior_strength + 1))
    is_blocked = (rate > thresholds.max_host_failure_rate) & (
        rate - 2 * stddev > corpus_rate
    )
    return host_counts_df.withColumns(
        {"host_failure_rate": rate, "host_blocked": is_blocked}
    )


def fit_beta_prior(host_counts_df: DataFrame) -> tuple[float, float]:
    """Estimate the prior mean and strength (alpha + beta) of host failure rates by the method of moments.

    The between-host variance in excess of sampling noise gives the intraclass correlation, which for a beta prior
    is 1 / (strength + 1).
    """
    size = col("documents").cast("double")
    failing = col("failing").cast("double")
    totals_df = host_counts_df.agg(
        count("*"),
        F.sum(size),
        F.sum(size * size),
        F.sum(failing),
        F.sum(failing * failing / size),
    )
    num_hosts, num_docs, num_failures, sum_sq_sizes, weighted_sum_sq_rates = (
        totals_df.first()
    )
    min_strength, max_strength = PRIOR_STRENGTHS
    if not num_hosts:
        return 0.0, max_strength
    mean = num_failures / num_docs
    variance = mean * (1 - mean)
    overdispersion = (
        weighted_sum_sq_rates - num_failures * mean - variance * (num_hosts - 1)
    )
    max_overdispersion = variance * (
        num_docs - sum_sq_sizes / num_docs - (num_hosts - 1)
    )
    if min(overdispersion, max_overdispersion) < 1e-9:
        return mean, max_strength
    return mean, min(
        max(max_overdispersion / overdispersion - 1, min_strength), max_strength
    )


def _any_of(rules: Sequence[str]) -> Column:
    return reduce(or_, map(col, rules))
