"""Detect benchmark items in documents, even when their numbers, names and units have been changed.

Items and documents are normalised to *templates*: lowercase tokens without punctuation, in which each number, name
and unit is replaced by a typed slot. Sliding windows over the templates are joined by hash. Windows that match at the
same offset form an *alignment*, whose slot substitutions must be consistent. This distinguishes the same item with
different values from a different item with the same wording.
"""

from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    initcap,
    least,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from spintally.llm.tables import (
    join_by_size,
    with_text_key,
    materialize_with_size,
    coalesce_empty,
    text_key,
)
from spintally.scratch import MaterializedResult

NUMBER = "<number>"
NAME = "<name>"
UNIT = "<unit>"

# Spelled-out English numbers.
NUMBER_WORDS = (
    "zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen "
    "eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen"
).split()

# Units of length, mass, volume, time, speed and currency. A token counts as a unit only directly after a number.
UNIT_SYMBOLS = "mm cm m km ft feet yd mi inches mg g kg lb lbs oz ml l gal ms s sec min h hr hrs mph kph yen".split()
UNIT_NOUNS = (
    "millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch foot yard mile "
    "milligram gram kilogram ton tonne pound ounce milliliter millilitre liter litre gallon quart pint cup "
    "second minute hour day week month year degree percent dollar cent euro rupee"
).split()

# A word, or a number including its decimal and thousands separators.
_TOKEN = r"[\p{L}\p{M}]+|\p{N}(?:[\p{N}.,]*\p{N})?"
# Kana and ideographs are written without spaces, so each character is treated as a token.
_CJK_CHAR = r"[\u3040-\u9FFF]"


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for deciding whether a document contains a benchmark item.

    Windows are ``window`` words long, so shorter items never match. A window with fewer than ``min_fixed_words``
    non-slot words would match any table of numbers, so its slot values must match too. An item is detected once
    matches cover at least ``min_words`` of its words, or a ``min_share`` fraction of them.
    """

    window: int = 8
    min_fixed_words: int = 4
    min_words: int = 13
    min_share: float = 0.8


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Flag whether each row of ``docs`` is ``contaminated`` by ``benchmark`` (``item_id``, ``text``).

    ``item_ids`` lists the matched items, ``matched_words`` is the highest matched word count among them, and
    ``reparameterised`` is true if any matched with substituted values. Texts are not truncated. Null, empty and
    too-short texts never match, on either side. Duplicate documents and rows with null ids each get the result for
    their own text; duplicate items count once. Extra columns are ignored, and either input may be empty.
    """
    joined = join_by_size(
        docs.select("doc_id", text_key()),
        _find_contaminated_texts(docs, benchmark, config),
        "text_key",
        "left",
    )
    return joined.select(
        "doc_id",
        col("item_ids").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        coalesce("matched_words", lit(0)).cast("long").alias("matched_words"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` that :func:`find_contamination` does not flag, preserving all columns."""
    return join_by_size(
        with_text_key(docs),
        _find_contaminated_texts(docs, benchmark, config),
        "text_key",
        "left_anti",
    ).select("doc.*")


def tokenise(text: Column) -> Column:
    return regexp_extract_all(regexp_replace(text, _CJK_CHAR, " $0 "), lit(_TOKEN), 0)


def template(tokens: Column) -> Column:
    """Map tokens to template words. Capitalised words are treated as names, even at the start of a sentence."""
    unit_pattern = "|".join([*UNIT_SYMBOLS, *(f"{noun}s?" for noun in UNIT_NOUNS)])
    # A three-letter lookahead rejects most words without trying the full alternation.
    prefix_pattern = "".join(
        f"[{''.join(sorted(set(letters)))}]" for letters in zip(*NUMBER_WORDS)
    )
    slot_rules = (
        (
            rf" (?:\p{{N}}[^ ]*+|(?i:(?={prefix_pattern})(?:{'|'.join(NUMBER_WORDS)})))(?= )",
            f" {NUMBER}",
        ),
        (rf"{NUMBER} (?i:{unit_pattern})(?= )", f"{NUMBER} {UNIT}"),
        (r" \p{Lu}\p{M}*+\p{Ll}[^ ]*+", f" {NAME}"),
    )
    padded = concat_ws(" ", lit(""), tokens, lit(""))
    return split(
        trim(
            lower(
                reduce(
                    lambda text, rule: regexp_replace(text, *rule), slot_rules, padded
                )
            )
        ),
        " ",
    )


def _explode_windows(texts: DataFrame, config: MatchConfig) -> DataFrame:
    """Explode ``text`` into one row per window, with its ``window_key``, position ``at``, words and values."""
    passthrough_cols = texts.drop("text").columns
    tokens = col("tokens")
    words = col("template")
    start = col("at")
    last_start = size(tokens) - config.window
    positions = (
        texts.select(
            *passthrough_cols, tokenise(coalesce_empty("text")).alias("tokens")
        )
        .withColumn("template", template(tokens))
        .withColumn("at", explode(when(last_start >= 0, sequence(lit(0), last_start))))
    )
    window = [words[start + offset] for offset in range(config.window)]
    fixed_word_count = reduce(
        add, ((~word.startswith("<")).cast("int") for word in window)
    )
    values = lower(concat_ws(" ", F.slice(tokens, start + 1, config.window)))
    key = when(fixed_word_count >= config.min_fixed_words, xxhash64(*window)).otherwise(
        xxhash64(values)
    )
    return positions.select(
        *passthrough_cols,
        key.alias("window_key"),
        "at",
        array(*window).alias("words"),
        split(values, " ").alias("values"),
        size(tokens).alias("length"),
    )


def _item_windows(benchmark: DataFrame, config: MatchConfig) -> DataFrame:
    """Return each item's windows in original, lower and title case, since casing affects name detection."""
    text = coalesce_empty("text")
    capitalised = initcap(concat_ws(" ", tokenise(text)))
    case_variants = benchmark.select(
        "item_id", explode(array(text, lower(text), capitalised)).alias("text")
    )
    windows = _explode_windows(
        case_variants.distinct().withColumn("spelling", xxhash64("text")), config
    )
    return windows.withColumnsRenamed({"at": "item_at", "values": "item_values"})


def _find_contaminated_texts(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig
) -> MaterializedResult:
    """Return the matched items and match statistics for each contaminated text.

    The first pass joins on hashes only. Texts with at least one hit are then read again with their slot values.
    """
    items = materialize_with_size(_item_windows(benchmark, config), "item-windows")
    item_keys = materialize_with_size(
        items.rows.select("window_key").distinct(), "item-keys"
    )
    texts = docs.select(text_key(), "text")
    hits = join_by_size(
        _explode_windows(texts, config).select("text_key", "window_key"),
        item_keys,
        "window_key",
        "left_semi",
    )
    candidates = join_by_size(
        texts,
        materialize_with_size(hits.select("text_key").distinct(), "suspects"),
        "text_key",
        "left_semi",
    )

    windows = _explode_windows(candidates.distinct(), config).select(
        "text_key", "window_key", "at", "values"
    )
    coverage = (
        _alignments(join_by_size(windows, items, "window_key"), config)
        .groupBy("text_key", "item_id", "spelling", "length")
        .agg(
            size(_collect_union("covered")).alias("matched_words"),
            F.max("is_changed").alias("is_changed"),
        )
    )
    threshold = least(lit(config.min_words), config.min_share * col("length"))
    contaminated = (
        coverage.filter(col("matched_words") >= threshold)
        .groupBy("text_key")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("matched_words").alias("matched_words"),
            F.max("is_changed").alias("reparameterised"),
        )
    )
    return materialize_with_size(contaminated, "leaks")


def _alignments(matches: DataFrame, config: MatchConfig) -> DataFrame:
    """Return the item positions ``covered`` by each alignment, and whether any values were substituted.

    An alignment is consistent if each item value always maps to the same replacement and distinct names stay
    distinct. For an inconsistent alignment, only the verbatim windows count.
    """
    pairs = arrays_zip(
        col("words").alias("kind"),
        col("item_values").alias("old"),
        col("values").alias("new"),
    )
    is_verbatim = col("values") == col("item_values")
    aligned = matches.groupBy(
        "text_key", "item_id", "spelling", "length", col("at") - col("item_at")
    ).agg(
        _collect_union(
            F.filter(pairs, lambda pair: pair["kind"].startswith("<"))
        ).alias("slots"),
        collect_set("item_at").alias("starts"),
        collect_set(when(is_verbatim, col("item_at"))).alias("verbatim_starts"),
    )
    name_slots = F.filter("slots", lambda slot: slot["kind"] == NAME)
    original_values = transform("slots", lambda slot: concat(slot["kind"], slot["old"]))
    is_consistent = _all_distinct(original_values) & _all_distinct(name_slots["new"])
    starts = when(is_consistent, col("starts")).otherwise(col("verbatim_starts"))
    covered = flatten(
        transform(starts, lambda start: sequence(start, start + config.window - 1))
    )
    is_changed = is_consistent & (size("starts") > size("verbatim_starts"))
    return aligned.withColumns(
        {"covered": array_distinct(covered), "is_changed": is_changed}
    )


def _collect_union(arrays: Column | str) -> Column:
    return array_distinct(flatten(collect_set(arrays)))


def _all_distinct(values: Column) -> Column:
    return size(array_distinct(values)) == size(values)
