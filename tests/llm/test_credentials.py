"""All keys, passwords and hosts in these tests are fake."""

import random
import re
from hashlib import sha256

from pyspark.sql.functions import lit

from spintally.llm.credentials import find_secrets, redact_secrets
from spintally.llm.queries import secret_spans
from spintally.session import scoped_settings
from tests.llm.support import (
    DOCS_SCHEMA,
    NO_BROADCAST_CONF,
    read_sample_rows,
    write_corpus,
)
from tests.support import assert_rows, make_dataframe

ACCESS = "AKIA" + "MADEUP00" * 2
OPAQUE = "Made/Up+0" * 4 + "Test"
HEX = "0123456789abcdef" * 2

HIGH_CONFIDENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 20),
    "hex": (r"([0-9a-f]+)", 24),
}


def expected_high_confidence_findings(text: str | None) -> tuple:
    spans = sorted(
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, min_length)) in enumerate(
            HIGH_CONFIDENCE_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[1]) >= min_length
    )
    counts = (sum(span[1] == rank for span in spans) for rank in range(3))
    return *counts, sha256(",".join(span[2] for span in spans).encode()).hexdigest()


def test_high_confidence_findings_match_reference_scan(spark, tmp_path):
    fragments = [
        "token",
        "API_KEY",
        "paſſwd",
        "=",
        ":",
        " ",
        '"',
        "\n",
        "😀",
        "abc",
        "x",
        ACCESS,
        "AKIA",
        HEX,
        HEX[:12],
    ]
    rng = random.Random(0)
    texts = ["".join(rng.choices(fragments, k=25)) for _ in range(300)]
    texts += [None, "", HEX, "token:token:abcdefg", f"é token={HEX} " * 5000]
    rows = read_sample_rows("documents") + list(enumerate(texts, 1000))

    findings_df = secret_spans(spark, write_corpus(tmp_path, documents=rows))
    assert_rows(
        findings_df.drop("spans"),
        [(row[0], *expected_high_confidence_findings(row[1])) for row in rows],
    )


def test_low_confidence_findings_require_nearby_complementary_match(spark):
    cases = {
        f"😀 {OPAQUE}": [],
        f"😀 {ACCESS}\n{OPAQUE}": [("access", ACCESS), ("opaque", OPAQUE)],
        f"{ACCESS}\n \n{OPAQUE}": [("access", ACCESS)],
        f"{ACCESS}\n[other]\n{OPAQUE}": [("access", ACCESS)],
        f"{ACCESS}{' ' * 200}{OPAQUE}": [("access", ACCESS), ("opaque", OPAQUE)],
        f"{OPAQUE}{' ' * 201}{ACCESS}": [("access", ACCESS)],
        "user: ann, host=db.test": [],
        f"pwd=abc {OPAQUE}": [],
        f"client_id={OPAQUE.replace('/', '').replace('+', '')}": [],
        "Server=db;Uid=ann;Pwd=a!b": [
            ("endpoint", "Server=db"),
            ("login", "Uid=ann"),
            ("passphrase", "Pwd=a!b"),
        ],
        "at db://ann:a!b@db.test:54/x": [
            ("endpoint", "db://ann:a!b@db.test:54"),
            ("url_password", "//ann:a!b"),
        ],
        f"see https://docs.test/{OPAQUE}": [],
    }
    texts = list(cases)
    with scoped_settings(spark, NO_BROADCAST_CONF):
        findings = find_secrets(
            make_dataframe(spark, enumerate(texts), DOCS_SCHEMA)
        ).collect()
    assert {
        texts[i]: [(s.kind, texts[i][s.start : s.end]) for s in spans]
        for i, spans in findings
    } == cases


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    cases = {
        f'😀 token = "{HEX}" and {ACCESS}.': '😀 #" and #.',
        f"{HEX}{ACCESS}": "#",
        f"é {HEX}" * 3000: "é #" * 3000,
        "nothing here": "nothing here",
        "": "",
        None: None,
    }
    docs_df = make_dataframe(spark, [(None, text) for text in cases] * 2, DOCS_SCHEMA)
    name_collision_df = docs_df.withColumns(
        dict.fromkeys(["doc", "text_key", "tail", "hex"], lit(7))
    )
    assert_rows(
        redact_secrets(name_collision_df, "#"),
        [(None, text, 7, 7, 7, 7) for text in cases.values()] * 2,
    )
