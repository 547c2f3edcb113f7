import html
import random
import re

import pytest
from pyspark.sql.functions import lit
from spintally.llm.extraction.pages import extract_main_text
from spintally.llm.queries import page_texts
from tests.llm.support import PAGES_SCHEMA, generate_text, read_sample_rows
from tests.support import assert_rows, make_dataframe, sample_dir


def make_article_blocks(page_id: int) -> list[str]:
    return [generate_text((page_id, i), 30 if i else 5) for i in range(2 + page_id % 4)]


def make_unlabelled_page(blocks: list[str]) -> str:
    """Build a page with no markup identifying the article and a legal notice longer than the article."""
    paragraphs = "".join(f"<p>{block}</p>" for block in blocks[1:])
    return (
        f"<div><h1>The Site</h1></div><div><div><p>{generate_text('legal', 400)}</p></div>"
        f"<div><h2>{blocks[0]}</h2>{paragraphs}<p>Tell your friends.</p></div>"
        f"<div><div>Also read: {generate_text(blocks, 6)}</div></div></div><div>Page made in {len(paragraphs)} ms</div>"
    )


def test_extracts_article_blocks_from_sample_pages(spark):
    def extract_article(raw_html: str) -> str:
        blocks = re.split(
            r"</?(?:h1|p|b|br)>", re.search(r"(?s)<article>(.*)</article>", raw_html)[1]
        )
        return "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )

    expected = [
        (page_id, url, extract_article(raw_html), len(extract_article(raw_html)))
        for page_id, url, raw_html in read_sample_rows("pages", "sf0.01")
    ]
    assert_rows(page_texts(spark, sample_dir("sf0.01")), expected)


def test_splits_large_host_into_cohorts_and_handles_edge_case_rows(spark):
    cases = [
        (
            n,
            f"http://hot.test/{n}",
            make_unlabelled_page(make_article_blocks(n)),
            "\n".join(make_article_blocks(n)),
        )
        for n in range(90)
    ]
    cases += [
        cases[0],
        (None, None, "<p>😀</p>", "😀"),
        (None, "no host", None, ""),
        (91, "http://a/", "", ""),
    ]
    pages_df = make_dataframe(
        spark, [case[:3] for case in cases], PAGES_SCHEMA
    ).withColumns(dict.fromkeys(["host", "text"], lit(7)))
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_rows(extract_main_text(pages_df, cohort_pages=30), expected)
