"""Detect and redact secrets, including those identifiable only as part of a multi-part credential.

A username, random-looking string or server address is inconclusive on its own. These *weak* candidates are reported
only when a complementary match is nearby in the same scope: a secret requires an identifier or an endpoint, and
vice versa. Scopes are delimited by blank lines and ``[section]`` headers.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    floor,
    inline,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

from spintally.llm.tables import (
    join_by_size,
    with_text_key,
    materialize_with_size,
    text_key,
)
from spintally.scratch import materialize

# Maximum number of characters between two parts of the same credential.
MAX_PAIR_DISTANCE = 200

MASK = "[REDACTED]"


@dataclass(frozen=True)
class Detector:
    """A detection rule for one kind of credential part. A ``pattern`` match is valid if it also matches ``check``.

    ``clue`` is a cheaper prefilter regex that every valid match satisfies, so texts that fail it are skipped.
    """

    kind: str
    role: str
    is_weak: bool
    pattern: str
    check: str = ""
    clue: str = ""


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR = r"[A-Za-z0-9+/_.=-]"
_SCOPE_END = r"\n[\x20\t\r]*+(?=[\n\[])"


def _assignment_pattern(key_pattern: str, value_pattern: str) -> str:
    return rf"(?i)(?<![a-z])(?:{key_pattern}){_ASSIGNMENT}{value_pattern}"


# Credential patterns for code and configuration. This order breaks ties between spans with the same start offset.
DETECTORS = (
    Detector(
        "assign",
        "secret",
        is_weak=False,
        pattern=rf"(?i)(?:password|passwd|secret|token|api_?key){_ASSIGNMENT}{_VALUE_CHAR}+",
        check=rf"\A[A-Za-z_]+{_ASSIGNMENT}{_VALUE_CHAR}{{6}}",
        clue="[:=]",
    ),
    Detector("access", "identifier", is_weak=False, pattern=r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", "secret", is_weak=False, pattern=r"[0-9a-f]{24,}"),
    Detector(
        "login",
        "identifier",
        is_weak=True,
        pattern=_assignment_pattern(
            "user(?:_?name)?|uid|login|(?:client|account|key)_?s?id",
            r"[A-Za-z0-9_.@-]{2,}",
        ),
        clue="[:=]",
    ),
    Detector(
        "passphrase",
        "secret",
        is_weak=True,
        pattern=_assignment_pattern(
            "pass(?:word|wd|phrase)?|pwd|pin|secret|key|auth", r"""[^\s"',;]{3,}"""
        ),
        clue="[:=]",
    ),
    Detector(
        "url_password",
        "secret",
        is_weak=True,
        pattern=r"//[^\s/:@]{0,128}:[^\s/@]{1,256}(?=@)",
    ),
    Detector(
        "opaque",
        "secret",
        is_weak=True,
        pattern=r"(?<![\w+/.-])[\w+-][\w+/-]{19,}={0,2}",
        check=r"\A(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])",
        clue="[0-9]",
    ),
    Detector(
        "endpoint",
        "endpoint",
        is_weak=True,
        pattern=rf"(?i)(?<![a-z])(?:[a-z]{{2,16}}+://|(?:host(?:name)?|server|endpoint){_ASSIGNMENT}(?:[a-z]+://)?)"
        r"(?:[^\s/@]{1,385}@)?[a-z0-9.-]+(?::[0-9]+)?",
        clue="[:=]",
    ),
)


def find_secrets(docs: DataFrame, max_distance: int = MAX_PAIR_DISTANCE) -> DataFrame:
    """Return ``doc_id`` and ``spans``, an array of (``start``, ``rank``, ``end``, ``kind``), for each row of ``docs``.

    Offsets are 0-based, end-exclusive and measured in code points. Spans are sorted by ``start`` and then ``rank``,
    the detector's index in :data:`DETECTORS`. Only spans of different kinds can overlap. Texts are scanned in full,
    and null or empty texts have no spans. Duplicate rows and rows with null ids each get the spans for their own
    text. Extra columns are ignored, and empty input yields an empty result.
    """
    spans = sort_array(collect_list(struct("start", "rank", "end", "kind")))
    spans_by_text = materialize_with_size(
        _confirmed_matches(docs, max_distance)
        .groupBy("text_key")
        .agg(spans.alias("spans")),
        "secret-spans",
    )
    joined = join_by_size(
        docs.select("doc_id", text_key()), spans_by_text, "text_key", "left"
    )
    return joined.select("doc_id", coalesce("spans", array()).alias("spans"))


def redact_secrets(
    docs: DataFrame, mask: str = MASK, max_distance: int = MAX_PAIR_DISTANCE
) -> DataFrame:
    """Replace each span detected by :func:`find_secrets` with ``mask``, merging overlapping or adjacent spans.

    All other text, including null values, and all other columns and rows are unchanged.
    """
    preceding_window = (
        Window.partitionBy("text_key")
        .orderBy("start", "rank")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    matches = _confirmed_matches(docs, max_distance).withColumn(
        "covered", F.max("end").over(preceding_window)
    )
    is_new_span = col("covered").isNull() | (col("start") > col("covered"))
    gap_range = struct(
        coalesce("covered", lit(0)).alias("from"), col("start").alias("until")
    )
    unmasked_ranges = matches.groupBy("text_key").agg(
        sort_array(collect_list(when(is_new_span, gap_range))).alias("stretches"),
        F.max("end").alias("tail"),
    )

    def join_unmasked_segments(characters: Column) -> Column:
        segments = transform(
            "stretches",
            lambda s: F.slice(characters, s["from"] + 1, s["until"] - s["from"]),
        )
        return array_join(
            transform(segments, lambda segment: array_join(segment, "")), mask
        )

    # A character array has constant-time offset lookup, whereas each substring call would scan from the start.
    text = col("doc.text")
    head = transform(array(split(text, "")), join_unmasked_segments)[0]
    redacted = when(
        col("tail").isNotNull(), concat(head, lit(mask), substr(text, col("tail") + 1))
    )
    joined = join_by_size(
        with_text_key(docs),
        materialize_with_size(unmasked_ranges, "clear-stretches"),
        "text_key",
        "left",
    )
    return joined.select(
        col("doc").withField("text", redacted.otherwise(text)).alias("doc")
    ).select("doc.*")


def _confirmed_matches(docs: DataFrame, max_distance: int) -> DataFrame:
    """Return all strong matches, plus weak ones with a complementary match within ``max_distance`` in the same scope.

    The range join runs as an equi-join on bins of ``max_distance`` characters, so only nearby matches are compared.
    """
    candidates = materialize(_locate_candidates(docs), "credential-parts")
    is_secret = col("role") == "secret"

    def explode_bins(margin: int) -> Column:
        first_bin, last_bin = (
            floor(bound / max(max_distance, 1))
            for bound in (col("start") - margin, col("end") + margin)
        )
        return explode(sequence(first_bin, last_bin)).alias("cell")

    weak = (
        candidates.filter("is_weak")
        .select("*", explode_bins(max_distance), (~is_secret).alias("side"))
        .alias("weak")
    )
    others = candidates.select(
        "text_key", "scope", "start", "end", explode_bins(0), is_secret.alias("side")
    ).alias("other")
    join_conditions = [
        *(
            col(f"weak.{key}") == col(f"other.{key}")
            for key in ("text_key", "scope", "cell", "side")
        ),
        col("other.start") <= col("weak.end") + max_distance,
        col("weak.start") <= col("other.end") + max_distance,
        # Two matches on the same value share an end offset and must not confirm each other.
        col("weak.end") != col("other.end"),
    ]
    confirmed_weak = (
        weak.join(others, join_conditions, "left_semi")
        .select(*candidates.columns)
        .distinct()
    )
    return candidates.filter(~col("is_weak")).union(confirmed_weak)


def _locate_candidates(docs: DataFrame) -> DataFrame:
    """Return the candidate matches in each distinct text, with their ``start``, ``end`` and ``scope`` index.

    Spark's regex functions do not return the offsets of all matches. Since a text alternates between gaps and
    matches, offsets are computed as a running sum of their lengths.
    """
    match_cols = {detector.kind: _matches(detector) for detector in DETECTORS}
    segments = concat(
        *(_match_segments(rank, detector) for rank, detector in enumerate(DETECTORS))
    )
    matches = (
        docs.select("text", text_key())
        .withColumns(match_cols)
        .select("text_key", inline(segments))
        .distinct()
    )

    running_window = (
        Window.partitionBy("text_key", "rank")
        .orderBy("ordinal")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_offsets = matches.withColumns(
        {
            "end": F.sum(col("gap") + col("length")).over(running_window).cast("int"),
            "scope": F.sum("scope_ends").over(running_window),
        }
    )
    start = (col("end") - col("length")).alias("start")
    return with_offsets.filter("counts").select(
        "text_key", "rank", "kind", "role", "is_weak", "scope", start, "end"
    )


def _matches(detector: Detector) -> Column:
    prefiltered_text = when(col("text").rlike(detector.clue), col("text")).otherwise("")
    return regexp_extract_all(prefiltered_text, lit(detector.pattern), 0)


def _match_segments(rank: int, detector: Detector) -> Column:
    """Return an array of structs describing each match in the ``detector.kind`` column and the gap preceding it."""

    def build_segment(pair: Column, ordinal: Column) -> Column:
        fields = {
            "rank": lit(rank),
            "kind": lit(detector.kind),
            "role": lit(detector.role),
            "is_weak": lit(detector.is_weak),
            "ordinal": ordinal,
            "gap": length(pair["gap"]),
            "scope_ends": regexp_count(pair["gap"], lit(_SCOPE_END)),
            "length": length(pair["match"]),
            "counts": pair["match"].rlike(detector.check),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    matches = col(detector.kind)
    gaps = when(
        size(matches) > 0, F.slice(split("text", detector.pattern), 1, size(matches))
    )
    return transform(
        arrays_zip(gaps.otherwise(matches).alias("gap"), matches.alias("match")),
        build_segment,
    )
