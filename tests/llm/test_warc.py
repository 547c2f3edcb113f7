import gzip
import io
import tracemalloc
from hashlib import sha256

import pytest
from pyspark.sql.functions import lit

from spintally.llm.queries import archived_pages
from spintally.llm.warc import (
    read_chunks,
    stream_chunks,
    summarise_records,
    write_archives,
)
from tests.llm.support import (
    PAGES_SCHEMA,
    generate_text,
    read_sample_rows,
    run_corpus_sql,
    write_corpus,
)
from tests.support import assert_rows, make_dataframe

# A payload that mimics a WARC record boundary followed by a new record header.
FAKE_HEADER_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00😀" * 5


def test_archived_pages_match_reference_sql(spark, tmp_path):
    payloads = [
        None,
        "",
        "é" * 50,
        "x" * 99,
        FAKE_HEADER_PAYLOAD,
        generate_text(1, 50_000),
    ] * 3
    edge_case_pages = [
        (2000 - i, [None, "", "http://a/\r\nb é"][i % 3], html)
        for i, html in enumerate(payloads)
    ]
    data_dir = write_corpus(tmp_path, pages=read_sample_rows("pages") + edge_case_pages)
    assert_rows(
        archived_pages(spark, data_dir), run_corpus_sql("archived_pages", data_dir)
    )


def test_chunks_round_trip_payloads_with_cumulative_digests(spark, tmp_path):
    payloads = dict(
        enumerate(["", "x" * 64, FAKE_HEADER_PAYLOAD, generate_text(1, 300)])
    )
    pages_df = make_dataframe(
        spark,
        [(page_id, "http://a/", html) for page_id, html in payloads.items()],
        PAGES_SCHEMA,
    ).coalesce(1)
    archives_df = write_archives(
        pages_df.withColumn("digest", lit(7)), str(tmp_path / "a b"), archive_bytes=500
    )
    chunks = read_chunks(archives_df, chunk_bytes=32).orderBy("chunk_no").collect()

    reassembled = dict.fromkeys(payloads, b"")
    for chunk in chunks:
        prefix = reassembled[chunk.page_id] = reassembled[chunk.page_id] + chunk.data
        assert (chunk.bytes_so_far, chunk.sha256_so_far) == (
            len(prefix),
            sha256(prefix).hexdigest(),
        )
        assert len(chunk.data) <= 32 and chunk.is_last == (
            prefix == payloads[chunk.page_id].encode()
        )
    assert reassembled == {page_id: html.encode() for page_id, html in payloads.items()}
    files = list((tmp_path / "a b").iterdir())
    assert len(files) == archives_df.count() > 1 and gzip.decompress(
        files[0].read_bytes()
    ).startswith(b"WARC/1.1\r\n")


def test_duplicate_rows_and_null_ids_each_produce_one_record(spark, tmp_path):
    pages_df = make_dataframe(
        spark,
        [(page_id, None, "x" * 100) for page_id in (1, 1, 2, 2, None)],
        PAGES_SCHEMA,
    )
    records_df = summarise_records(read_chunks(write_archives(pages_df, str(tmp_path))))
    expected = (
        [(1, "response", None)] * 2 + [(2, "revisit", 1)] * 2 + [(None, "revisit", 1)]
    )
    assert_rows(records_df.select("page_id", "record_type", "refers_to"), expected)


def test_streams_large_record_with_bounded_memory():
    payload_size = 20 * 2**20
    stream = io.BytesIO(
        f"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: {payload_size}\r\n\r\n".encode()
        + bytes(payload_size)
    )
    tracemalloc.start()
    bytes_read = sum(len(chunk[-1]) for chunk in stream_chunks(stream, 2**16))
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert bytes_read == payload_size and peak_bytes < 2**20


@pytest.mark.parametrize(
    ("fields", "problem"),
    [
        ("Content-Length: 9", "cut off"),
        ("Content-Length: many", "lacks"),
        (
            f"WARC-Type: response\r\nWARC-Payload-Digest: sha256:{'0' * 64}\r\nContent-Length: 4",
            "does not match",
        ),
    ],
)
def test_rejects_corrupt_records(fields, problem):
    with pytest.raises(ValueError, match=problem):
        list(stream_chunks(io.BytesIO(f"WARC/1.1\r\n{fields}\r\n\r\ntext".encode()), 2))
