from collections import Counter

import numpy as np
import pytest

from tests.comparing import assert_same_rows, create_dataframe, collect_rows
from tests.llm.corpora import (
    create_documents_df,
    edge_case_documents,
    random_text,
    read_columns,
    split_words,
)
from tillstar.llm.quality_rules import (
    BetaPrior,
    apply_quality_rules,
    compute_quality_metrics,
)
from tillstar.llm.queries import quality_verdicts

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def run_quality_rules(spark, rows: list[tuple], *columns: str) -> list[tuple]:
    return collect_rows(
        apply_quality_rules(
            compute_quality_metrics(
                create_dataframe(spark, rows, "source string, text string")
            )
        ).select(*columns)
    )


def test_query_matches_reference_counts(spark, odd):
    expected_counts = [
        (doc_id, *reference_counts(text)) for doc_id, text in read_columns(odd)
    ]
    failure_flags = [
        num_words < 10 or 100 * num_repeated > 20 * num_words
        for _, num_words, *_, num_repeated in expected_counts
    ]
    expected = [
        (*counts, failed, not failed)
        for counts, failed in zip(expected_counts, failure_flags, strict=True)
    ]
    assert_same_rows(
        collect_rows(quality_verdicts(spark, odd).drop("host_failure_rate")), expected
    )


def test_metrics_match_reference_counts_on_edge_cases(spark):
    rows = [
        *edge_case_documents(),
        (1, "a\n \n \na\na \n<#>"),
        *[(seed, random_text(seed, 60, 3)) for seed in range(2, 30)],
    ]
    actual = collect_rows(
        compute_quality_metrics(create_documents_df(spark, rows)).select(
            "doc_id", *COUNTS
        )
    )
    assert_same_rows(
        actual, [(doc_id, *reference_counts(text)) for doc_id, text in rows]
    )


def test_documents_exactly_at_threshold_pass(spark):
    texts = {
        "nine words": random_text(1, 9),
        "ten words": random_text(1, 10),
        "a fifth repeated": f"a b c d e {random_text(2, 40)} a b c d e",
        "more repeated": f"a b c d e {random_text(2, 39)} a b c d e",
    }
    assert sorted(
        run_quality_rules(
            spark, list(texts.items()), "source", "base_failed", "failed_rules"
        )
    ) == [
        ("a fifth repeated", False, []),
        ("more repeated", True, ["repetitive"]),
        ("nine words", True, ["too_short"]),
        ("ten words", False, []),
    ]


def test_smoothed_failure_rate_rejects_spam_host_but_keeps_small_sample_host(
    spark, many_partitions
):
    clean_text = random_text(1, 30)
    noisy_text = random_text(2, 30).replace(" ", "$$ ")
    counts_by_host = {f"usual{n}": (20 - n % 4, n % 4) for n in range(60)}
    counts_by_host |= {"spam": (200, 400), "unlucky": (1, 2), None: (100, 300)}
    rows = [
        (host, text)
        for host, (num_clean, num_noisy) in counts_by_host.items()
        for text in [clean_text] * num_clean + [noisy_text] * num_noisy
    ]
    results = run_quality_rules(spark, rows, "source", "kept", "host_failure_rate")
    results_by_host = {host: (kept, rate) for host, kept, rate in results}
    assert len(results) == len(rows) and len(set(results)) == len(counts_by_host)
    assert [host for host, (kept, _) in results_by_host.items() if not kept] == ["spam"]
    assert (
        results_by_host["usual0"][1] < results_by_host["unlucky"][1] < 0.3
        and 0.6 < results_by_host["spam"][1] < 2 / 3
    )
    assert results_by_host[None] == (True, None)


@pytest.mark.parametrize(("failures", "kept"), [(2, True), (3, False)])
def test_single_host_uses_observed_failure_rate(spark, failures, kept):
    rows = [("only", random_text(1, 30))] * 2 + [("only", None)] * failures
    assert max(run_quality_rules(spark, rows, "n_words", "kept")) == (30, kept)


def test_recovers_beta_prior_from_simulated_hosts():
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 40, 50_000)
    rates = rng.binomial(sizes, rng.beta(2, 8, len(sizes))) / sizes
    prior = BetaPrior.from_moments(rates.mean(), rates.var(ddof=1), (1 / sizes).mean())
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.05)
