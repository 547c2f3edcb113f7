import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from spintally.llm.quality import fit_beta_prior, evaluate_quality
from spintally.llm.queries import quality_verdicts
from tests.llm.support import DOCS_SCHEMA, generate_text, read_sample_rows, write_corpus
from tests.support import assert_rows, make_dataframe


def expected_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    num_repeated = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * num_repeated > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        num_repeated,
        failed,
    )


def test_metrics_match_reference_implementation(spark, tmp_path):
    edge_cases = [
        None,
        "",
        " \n \n",
        "a",
        "a a a",
        "a a a a",
        "a b c a b",
        "😀\u00a0é\x0bx\r\n" * 2 + "\n<#>",
        "a\na \na",
    ]
    half_repeated = (
        f"{generate_text(1, 25)} {generate_text(2, 50)} {generate_text(1, 25)}"
    )
    rows = read_sample_rows("documents") + list(
        enumerate([*edge_cases, half_repeated, generate_text(3, 150_000, 60)], 1000)
    )
    result_df = quality_verdicts(spark, write_corpus(tmp_path, documents=rows))

    expected = [
        (row[0], *(metrics := expected_quality_metrics(row[1])), not metrics[-1])
        for row in rows
    ]
    assert_rows(result_df.select(*result_df.columns[:8]), expected)


def test_blocks_low_quality_host_only_with_enough_samples(spark):
    def make_host_rows(
        host: str | None, num_passing: int, num_failing: int
    ) -> list[tuple]:
        return [(None, generate_text(0, 60), host)] * num_passing + [
            (None, "too short", host)
        ] * num_failing

    baseline_rows = [
        row for i in range(30) for row in make_host_rows(f"usual{i}", 18, 2)
    ]
    rows = (
        baseline_rows
        + make_host_rows("spam", 3, 57)
        + make_host_rows("small", 1, 2)
        + make_host_rows(None, 1, 50)
    )
    docs_df = make_dataframe(spark, rows, f"{DOCS_SCHEMA}, source string").withColumns(
        dict.fromkeys(["host", "words", "kept"], lit(0))
    )
    result = evaluate_quality(docs_df)

    retained_df = result.documents.filter(
        "kept AND (host IS NULL OR host NOT LIKE 'usual%')"
    ).select("host")
    assert_rows(retained_df, [("small",), (None,)])
    assert result.documents.count() == len(rows)
    assert_rows(
        result.hosts.filter("host_blocked").select("host", "documents", "n_too_short"),
        [("spam", 60, 57)],
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = random.Random(0)
    hosts = [(rng.randint(1, 80), rng.betavariate(4, 16)) for _ in range(4000)]
    host_counts = [
        (size, sum(rng.random() < rate for _ in range(size))) for size, rate in hosts
    ]
    prior = fit_beta_prior(
        make_dataframe(spark, host_counts, "documents bigint, failing bigint")
    )
    assert prior == pytest.approx((0.2, 20), rel=0.1)
