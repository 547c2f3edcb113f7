"""URL allowlists and blocklists, matched by hashed host-suffix and path-prefix expressions.

Each URL is expanded into every ``host-suffix/path-prefix`` that could match a rule. The expressions are first joined
to the rules on a short SHA-256 prefix, which keeps the lookup table small enough to broadcast even for a long list.
Only the candidate matches are then verified against the full digest.
"""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    inline,
    left,
    lit,
    regexp_extract,
    sha2,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    when,
)

from spintally.llm.tables import join_by_size, materialize_with_size, coalesce_empty
from spintally.operators.joins import lookup

VERDICTS = ("allow", "block")

# Longer rules are rejected. This bounds the number of rule shapes, and therefore the expressions per URL.
MAX_RULE_CHARS = 4096

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


def url_host(url_col: str) -> Column:
    """Extract the ASCII-lowercased host, after the first ``://`` and up to ``/``, ``?`` or ``#``. Empty if absent."""
    return _lower_ascii(regexp_extract(coalesce_empty(url_col), _HOST_AND_PATH, 1))


def url_path(url_col: str) -> Column:
    """Extract the path, after the host and up to ``?`` or ``#``."""
    return regexp_extract(coalesce_empty(url_col), _HOST_AND_PATH, 2)


def build_rule_table(
    spark: SparkSession, rules: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Build the rules DataFrame for :func:`apply_url_rules` from a short list of (verdict, host, path) tuples."""
    rows = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(0, 1, 1, 1).select(
        inline(rows.cast("array<struct<verdict:string,host:string,path:string>>"))
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow", prefix_bytes: int = 4
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, the matching ``rule`` and the ``verdict`` for each row of ``pages``.

    A rule (``verdict``, ``host``, ``path``) matches its host and all subdomains if its path is a prefix of the URL's.
    The longest rule takes precedence, then the one with the longer host, then ``block``. If no rule matches, ``rule``
    is null and the verdict is ``default``; this includes null URLs and URLs without ``://``, whose host and path are
    empty. There is no limit on URL length.

    Duplicate rows and null ids are processed normally, and extra columns are ignored. Either input may be empty.
    A null rule path is treated as empty; a rule with no host or an unknown verdict raises ``ValueError``.
    """
    rule_table = materialize_with_size(_distinct_rules(rules), "url-rules")
    shapes = _rule_shapes(rule_table.rows)
    prefixes = materialize_with_size(
        rule_table.rows.select(_digest_prefix(prefix_bytes)).distinct(), "url-prefixes"
    )

    urls = pages.select(
        "page_id", url_host("url").alias("host"), url_path("url").alias("path")
    )
    expressions = (
        urls.select(
            "host", "path", explode(_host_suffixes(shapes["depths"])).alias("suffix")
        )
        .withColumn(
            "start",
            explode(_path_prefixes(shapes["folder_lengths"], shapes["other_lengths"])),
        )
        .select("host", "path", sha2(concat("suffix", "start"), 256).alias("digest"))
    )
    candidates = join_by_size(
        expressions.select("*", _digest_prefix(prefix_bytes)), prefixes, "prefix"
    )
    precedence = struct(F.length("rule"), F.length("rule_host"), "verdict", "rule")
    best_matches = (
        join_by_size(candidates, rule_table, "digest")
        .groupBy("host", "path")
        .agg(F.max(precedence).alias("winner"))
    )

    verdict = coalesce("winner.verdict", lit(default)).alias("verdict")
    return lookup(urls, best_matches, ["host", "path"], "left").select(
        "page_id", "host", "path", "winner.rule", verdict
    )


def _distinct_rules(rules: DataFrame) -> DataFrame:
    host = _lower_ascii(coalesce_empty("host"))
    path = coalesce_empty("path")
    normalised = rules.select(
        "verdict", host.alias("rule_host"), concat(host, path).alias("rule")
    )
    return normalised.distinct().withColumn("digest", sha2("rule", 256))


def _rule_shapes(rules: DataFrame) -> dict[str, list[int]]:
    """Validate the rules and collect their distinct host label counts and path lengths. Only these can match."""
    path = substr("rule", F.length("rule_host") + 1)
    is_valid = (
        coalesce_empty("verdict").isin(*VERDICTS)
        & col("rule_host").rlike(r"\A[^/?#]+\z")
        & ((path == "") | path.startswith("/"))
        & (F.length("rule") <= MAX_RULE_CHARS)
    )
    shapes = rules.agg(
        F.min(when(~is_valid, substring("rule", 1, 200))).alias("unsound"),
        collect_set(when(is_valid, size(split("rule_host", r"\.")))).alias("depths"),
        collect_set(when(is_valid & path.endswith("/"), F.length(path))).alias(
            "folder_lengths"
        ),
        collect_set(when(is_valid & ~path.endswith("/"), F.length(path))).alias(
            "other_lengths"
        ),
    ).first()
    if shapes["unsound"] is not None:
        raise ValueError(
            f"rule {shapes['unsound']!r} needs one of the verdicts {VERDICTS}, a host, a path that is empty "
            f"or starts with '/', and at most {MAX_RULE_CHARS} characters"
        )
    return shapes.asDict()


def _host_suffixes(depths: list[int]) -> Column:
    labels = split("host", r"\.")
    valid_depths = F.filter(
        _int_array_literal(depths), lambda depth: depth <= size(labels)
    )
    return transform(
        valid_depths, lambda depth: array_join(F.slice(labels, -depth, depth), ".")
    )


def _path_prefixes(folder_lengths: list[int], other_lengths: list[int]) -> Column:
    valid_folder_lengths = F.filter(
        _int_array_literal(folder_lengths),
        lambda length: substring("path", length, 1) == "/",
    )
    valid_other_lengths = F.filter(
        _int_array_literal(other_lengths), lambda length: length <= F.length("path")
    )
    return transform(
        concat(valid_folder_lengths, valid_other_lengths),
        lambda length: left("path", length),
    )


def _digest_prefix(prefix_bytes: int) -> Column:
    return (
        conv(substring("digest", 1, 2 * prefix_bytes), 16, -10)
        .cast("long")
        .alias("prefix")
    )


def _int_array_literal(values: list[int]) -> Column:
    return lit(sorted(values)).cast("array<int>")


def _lower_ascii(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)
