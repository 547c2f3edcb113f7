import re

from pyspark.sql.functions import lit

from spintally.llm.decontamination import drop_contaminated, find_contamination
from spintally.llm.queries import benchmark_contamination
from spintally.session import scoped_settings
from tests.llm.support import (
    DOCS_SCHEMA,
    NO_BROADCAST_CONF,
    generate_text,
    read_sample_rows,
)
from tests.support import assert_rows, make_dataframe, sample_dir

QUESTION_TEMPLATE = "{} walks {} {} to meet {}, and then {} walks back {} {} with {}. How far does {} walk in all?"
QUESTION = QUESTION_TEMPLATE.format(
    "Tom", 5, "km", "Mary", "Tom", 3, "km", "Mary", "Tom"
)
NUMERIC_QUESTION = "Sort 11 12 13 14 15 16 17 18 19 20 21 22 23 24"
BENCHMARK_ITEMS = [
    (1, QUESTION),
    (1, QUESTION),
    (2, NUMERIC_QUESTION),
    (3, generate_text("item", 60)),
    (4, "Too short"),
    (5, None),
    (6, ""),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return make_dataframe(spark, items, "item_id bigint, text string").withColumn(
        "at", lit(0)
    )


def test_flags_only_copies_and_consistent_variants(spark):
    verbatim = ((1,), False)
    variant = ((1,), True)
    clean = ((), False)
    item_words = generate_text("item", 60).split()
    cases = {
        QUESTION: verbatim,
        QUESTION.upper().replace(" ", " \n"): verbatim,
        QUESTION.title().replace(",", ""): verbatim,
        QUESTION_TEMPLATE.format(
            "Zoë", "1,200.5", "miles", "Li", "Zoë", "seven", "miles", "Li", "Zoë"
        ): variant,
        QUESTION_TEMPLATE.format(
            "Mary", 3, "km", "Tom", "Mary", 3, "km", "Tom", "Mary"
        ): variant,
        QUESTION_TEMPLATE.format(
            "Ann", 6, "km", "Bob", "Cy", 4, "km", "Di", "Ed"
        ): clean,
        QUESTION_TEMPLATE.format(
            "Ann", 6, "km", "Ann", "Ann", 4, "km", "Ann", "Ann"
        ): clean,
        QUESTION_TEMPLATE.format(
            "Ann", 6, "hours", "Bob", "Ann", 4, "kg", "Bob", "Ann"
        ): clean,
        NUMERIC_QUESTION: ((2,), False),
        NUMERIC_QUESTION.replace("1", "7").replace("2", "8"): clean,
        " ".join(item_words[20:33]): ((3,), False),
        " ".join(item_words[20:32]): clean,
        f"{generate_text(1, 100_000)} {QUESTION} {NUMERIC_QUESTION}": ((1, 2), False),
    }
    docs_df = make_dataframe(
        spark,
        [
            (i, f"{generate_text(i, 20)} {text} {generate_text(-i, 9)}")
            for i, text in enumerate(cases)
        ],
        DOCS_SCHEMA,
    )
    result_df = find_contamination(docs_df, benchmark(spark)).select(
        "doc_id", "contaminated", "item_ids", "reparameterised"
    )
    assert_rows(
        result_df,
        [
            (i, bool(ids), ids, is_variant)
            for i, (ids, is_variant) in enumerate(cases.values())
        ],
    )


def test_flags_sample_documents_with_13_gram_overlap(spark):
    def extract_ngrams(text: str) -> set[tuple]:
        words = re.findall(r"\w+", text.lower())
        return set(zip(*(words[start:] for start in range(13))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(text) for _, text in read_sample_rows("benchmark"))
    )
    expected = [
        (row[0], not benchmark_ngrams.isdisjoint(extract_ngrams(row[1])))
        for row in read_sample_rows("documents")
    ]
    assert any(is_contaminated for _, is_contaminated in expected)
    assert_rows(
        benchmark_contamination(spark, sample_dir("sf0.001")).select(
            "doc_id", "contaminated"
        ),
        expected,
    )


def test_drop_contaminated_preserves_edge_case_rows_and_all_columns(spark):
    clean_rows = [
        (None, "fine"),
        (1, None),
        (2, ""),
        (2, ""),
        (3, "shares an id with a leak"),
    ]
    docs_df = make_dataframe(
        spark, [*clean_rows, (3, QUESTION), (None, QUESTION)], DOCS_SCHEMA
    )
    name_collision_df = docs_df.withColumns(
        dict.fromkeys(["doc", "text_key", "item_ids"], lit(7))
    )
    with scoped_settings(spark, NO_BROADCAST_CONF):
        assert_rows(
            drop_contaminated(name_collision_df, benchmark(spark)),
            [(*row, 7, 7, 7) for row in clean_rows],
        )
    assert (
        drop_contaminated(docs_df, benchmark(spark, [])).count() == len(clean_rows) + 2
    )
