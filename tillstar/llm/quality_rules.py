"""Document quality filtering based on text metrics and per-host failure rates.

Rule failures are aggregated by host. Rates are noisy for hosts with few documents, so each rate is
shrunk towards the mean using a beta prior fitted across all hosts. If a host's shrunk rate exceeds
the threshold, all its documents are rejected, including those that pass the rules individually.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    size,
    split,
    struct,
    var_samp,
    when,
)

from tillstar.llm.documents import WORD_PATTERN, text_or_empty, unwrap_rows, wrap_rows
from tillstar.llm.words import TokenizedTexts, apply_text_udf
from tillstar.operators.joins import join_dimension
from tillstar.workspace import materialize

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
WORD_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_repeat_words")
ANY_RULE = "any_rule"

# Bounds on the prior's effective sample size, in documents.
MIN_PRIOR_STRENGTH = 2.0
MAX_PRIOR_STRENGTH = 1000.0


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds and the maximum failure rate allowed per host."""

    min_words: int = 10
    max_repeat_percent: int = 20
    max_symbols_per_100_words: int = 10
    max_dup_lines_per_100_words: int = 3
    mean_word_length: tuple[float, float] = (2.0, 12.0)
    max_host_failure_rate: float = 0.5

    def failures(self, metrics: Column) -> dict[str, Column]:
        """Map each rule name to a boolean column that is true when ``metrics`` violates the rule."""
        n_words, (min_length, max_length) = metrics["n_words"], self.mean_word_length
        return {
            "too_short": n_words < self.min_words,
            "repetitive": 100 * metrics["n_repeat_words"]
            > self.max_repeat_percent * n_words,
            "symbols": 100 * metrics["n_symbols"]
            > self.max_symbols_per_100_words * n_words,
            "duplicate_lines": 100 * metrics["n_dup_lines"]
            > self.max_dup_lines_per_100_words * n_words,
            "word_length": ~metrics["word_chars"].between(
                min_length * n_words, max_length * n_words
            ),
        }


@dataclass(frozen=True)
class BetaPrior:
    """Beta prior on a host's failure rate, given by its ``mean`` and effective sample size (``strength``)."""

    mean: float
    strength: float

    @classmethod
    def from_moments(
        cls, mean: float | None, variance: float | None, mean_inverse_size: float | None
    ) -> "BetaPrior":
        """Fit the prior to observed host rates by the method of moments, correcting for sampling variance."""
        mean = mean or 0.0
        sampling_factor = mean_inverse_size or 1.0
        max_variance = mean * (1 - mean)
        between_host_variance = (variance or 0.0) - max_variance * sampling_factor
        if between_host_variance <= 0 or sampling_factor == 1:
            return cls(mean, MAX_PRIOR_STRENGTH)
        strength = max_variance * (1 - sampling_factor) / between_host_variance - 1
        return cls(mean, min(max(strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH))

    def shrink(self, n_failures: Column, n_docs: Column) -> Column:
        return (n_failures + self.mean * self.strength) / (n_docs + self.strength)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Add quality metrics computed over each document's full ``text``. All are 0 for null or blank text.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by a 5-gram
    that repeats within the text, including its first occurrence).
    """
    counts = apply_text_udf(
        _count_words, ", ".join(f"{name} long" for name in WORD_COUNT_COLUMNS)
    )
    lines = F.filter(
        split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return unwrap_rows(
        wrap_rows(docs, counts.alias("counts"), lines.alias("lines")),
        **{name: col("counts")[name] for name in WORD_COUNT_COLUMNS},
        n_dup_lines=(size("lines") - size(array_distinct("lines"))).cast("long"),
    )


def evaluate_hosts(
    metrics: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each non-null ``host`` with its ``documents`` count, per-rule ``shrunk_rates`` and ``accepted`` flag."""
    failures = rules.failures(col("row"))
    failures[ANY_RULE] = greatest(*failures.values())
    failure_counts = [count_if(failed).alias(rule) for rule, failed in failures.items()]
    docs_with_host = wrap_rows(metrics, col(host_col).alias("host")).filter(
        isnotnull("host")
    )
    host_stats = materialize(
        docs_with_host.groupBy("host").agg(
            count("*").alias("documents"), *failure_counts
        )
    )

    # Weight hosts equally so that a very large host does not dominate the prior.
    n_docs = col("documents")
    rates = [col(rule) / n_docs for rule in failures]
    moments = host_stats.agg(
        *[struct(avg(rate), var_samp(rate), avg(1 / n_docs)) for rate in rates]
    ).first()
    priors = {
        rule: BetaPrior.from_moments(*rule_moments)
        for rule, rule_moments in zip(failures, moments, strict=True)
    }

    shrunk_rates = struct(
        *[prior.shrink(col(rule), n_docs).alias(rule) for rule, prior in priors.items()]
    )
    host_rates = host_stats.select(
        "host", "documents", shrunk_rates.alias("shrunk_rates")
    )
    return host_rates.withColumn(
        "accepted",
        F.round(col("shrunk_rates")[ANY_RULE], 9) <= rules.max_host_failure_rate,
    )


def apply_quality_rules(
    metrics: DataFrame, host_col: str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``base_failed``, ``kept``, ``failed_rules`` and ``host_failure_rate`` to per-document ``metrics``.

    Documents that are too short or repetitive are marked ``base_failed`` and never kept. The rest are
    kept if their host is null or accepted; a host exactly at the threshold is accepted. Duplicate rows
    are counted and preserved, and empty input returns no rows. Other columns pass through, unless an
    added column of the same name replaces them. ``metrics`` is materialized, so drop unneeded columns
    first.
    """
    metrics = materialize(metrics)
    host_results = evaluate_hosts(metrics, host_col, rules)
    failures = rules.failures(col("row"))
    base_failed = failures["too_short"] | failures["repetitive"]
    return unwrap_rows(
        join_dimension(
            wrap_rows(metrics, col(host_col).alias("host")),
            host_results,
            "host",
            "left",
        ),
        base_failed=base_failed,
        kept=~base_failed & coalesce("accepted", lit(True)),
        failed_rules=array_compact(
            array(*[when(failed, rule) for rule, failed in failures.items()])
        ),
        host_failure_rate=col("shrunk_rates")[ANY_RULE],
    )


def _count_words(texts: list[bytes]) -> pa.Array:
    words = TokenizedTexts(texts)
    start, stop = words.characters_before(words.starts, words.ends)
    symbol_offsets = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[words.raw])

    text_ids, window_starts = words.windows(REPEAT_WINDOW)
    window_keys = (
        words.window_ranks(REPEAT_WINDOW)[window_starts] * len(texts) + text_ids
    )
    _, key_ids, key_counts = np.unique(
        window_keys, return_inverse=True, return_counts=True
    )
    is_repeated = np.zeros(len(start), bool)
    is_repeated[
        window_starts[key_counts[key_ids] > 1, None] + np.arange(REPEAT_WINDOW)
    ] = True

    n_symbols = np.diff(np.searchsorted(symbol_offsets, words.text_starts))
    counts = [
        words.counts,
        words.totals(stop - start),
        n_symbols,
        words.totals(is_repeated),
    ]
    return pa.StructArray.from_arrays(counts, WORD_COUNT_COLUMNS)
