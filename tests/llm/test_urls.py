import random

import pytest
from pyspark.sql.functions import lit

from spintally.llm.queries import url_verdicts
from spintally.llm.urls import apply_url_rules, build_rule_table
from spintally.session import scoped_settings
from tests.llm.support import (
    NO_BROADCAST_CONF,
    read_sample_rows,
    run_corpus_sql,
    write_corpus,
)
from tests.support import assert_rows, make_dataframe

URLS = "page_id bigint, url string"
RULES = "verdict string, host string, path string"

EDGE_CASE_URLS = [
    None,
    "",
    "example.com/en/",
    "http://example.com",
    "http://example.com?next=/en/",
    "http://example.com/en",
    "HTTP://WWW.Example.COM/en/a#b",
    "http://a.www.example.com/en/",
    "http://example.com/EN/",
    "http://notexample.com/en/",
    "http://example.com:80/en/",
    "http://ÉCOLE.net/fr/\nline",
    "://net/es/?back=http://example.com/en/",
    f"http://{'a.' * 20_000}net/es/{'b/' * 20_000}",
]


def test_url_verdicts_match_reference_sql(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path,
        pages=read_sample_rows("pages") + list(enumerate(EDGE_CASE_URLS, 1000)),
    )
    assert_rows(url_verdicts(spark, data_dir), run_corpus_sql("url_verdicts", data_dir))


def test_url_rules_match_brute_force_with_prefix_collisions_and_shuffle_joins(spark):
    rng = random.Random(1)

    def random_host_and_path() -> tuple[str, str]:
        host = ".".join(rng.choices("abc", k=rng.randint(1, 4)))
        return host, ("/" + "".join(rng.choices("xy/", k=5)))[: rng.randint(0, 6)]

    rules = [
        (rng.choice(["allow", "block"]), *random_host_and_path()) for _ in range(150)
    ]
    urls = [random_host_and_path() for _ in range(400)]

    def build_expected_row(host: str, path: str) -> tuple:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[1]}") and path.startswith(rule[2])
        ]
        candidates = [
            (len(domain + prefix), len(domain), verdict, domain + prefix)
            for verdict, domain, prefix in matching_rules
        ]
        *_, verdict, rule = max(candidates, default=("block", None))
        return None, host, path, rule, verdict

    pages_df = make_dataframe(
        spark, [(None, f"s://{host}{path}") for host, path in urls], URLS
    )
    conflicting_df = pages_df.withColumns(
        dict.fromkeys(["host", "path", "rule", "verdict", "digest"], lit(0))
    )
    with scoped_settings(spark, NO_BROADCAST_CONF):
        verdicts_df = apply_url_rules(
            conflicting_df,
            make_dataframe(spark, rules, RULES),
            default="block",
            prefix_bytes=1,
        )
        assert_rows(verdicts_df, [build_expected_row(*url) for url in urls])


def test_handles_empty_rules_or_pages(spark):
    pages_df = make_dataframe(spark, [(1, "http://a/b")], URLS)
    assert_rows(
        apply_url_rules(pages_df, build_rule_table(spark, [])),
        [(1, "a", "/b", None, "allow")],
    )
    assert apply_url_rules(
        pages_df.limit(0), build_rule_table(spark, [("block", "a", None)])
    ).isEmpty()


@pytest.mark.parametrize(
    "rule", [("deny", "a", "/"), ("block", None, "/"), ("block", "a", "b")]
)
def test_rejects_invalid_rule(spark, rule):
    with pytest.raises(ValueError, match="needs one of the verdicts"):
        apply_url_rules(
            make_dataframe(spark, [], URLS), make_dataframe(spark, [rule], RULES)
        )
