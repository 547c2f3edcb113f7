import zlib
from collections import Counter
from itertools import accumulate

from pyspark.sql.functions import lit

from spintally.llm.queries import document_shards
from spintally.llm.sharding import assign_shards, text_size_bytes, write_shards
from spintally.session import scoped_settings
from tests.llm.support import DOCS_SCHEMA, read_sample_rows, write_corpus
from tests.support import assert_rows, make_dataframe, rows_of

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def test_shards_match_global_cumulative_sum_and_are_balanced(spark, tmp_path):
    rows = [
        *read_sample_rows("documents"),
        (1000, None),
        (1001, ""),
        (2**62, "é😀" * 3000),
    ]
    encoded = [(row[1] or "").encode() for row in rows]
    sizes = [len(text) + 1 for text in encoded]
    shards = [
        (2 * end - size) * 8 // (2 * sum(sizes))
        for end, size in zip(accumulate(sizes), sizes)
    ]
    expected = [
        (
            row[0],
            sizes[i],
            zlib.crc32(encoded[i]),
            "bytes",
            shards[i],
            i - shards.index(shards[i]),
            None,
        )
        for i, row in enumerate(rows)
    ]
    with scoped_settings(spark, NO_COALESCE_CONF):
        assert_rows(
            document_shards(spark, write_corpus(tmp_path, documents=rows[::-1])),
            expected,
        )

    shard_sizes = [
        sum(size for size, shard in zip(sizes, shards) if shard == shard_id)
        for shard_id in range(8)
    ]
    assert all(
        abs(shard_size - sum(sizes) / 8) <= max(sizes) for shard_size in shard_sizes
    )


def test_assigns_unique_slots_to_duplicates_and_preserves_colliding_columns(spark):
    duplicates_df = make_dataframe(
        spark, [(None, "same")] * 40, DOCS_SCHEMA
    ).withColumns({"shard": lit("mine"), "row": lit(7)})
    with scoped_settings(spark, NO_COALESCE_CONF):
        sharded_df = assign_shards(
            duplicates_df.repartition(5), text_size_bytes(), ["doc_id"], 4
        )
        assert_rows(
            sharded_df,
            [
                (None, "same", "mine", 7, shard, slot)
                for shard in range(4)
                for slot in range(10)
            ],
        )
    assert sharded_df.columns == [
        "doc_id",
        "text",
        "input_shard",
        "row",
        "shard",
        "slot",
    ]


def test_write_shards_writes_each_document_once(spark, tmp_path):
    rows = [(doc_id, "x" * 9) for doc_id in range(30)]
    write_shards(make_dataframe(spark, rows, DOCS_SCHEMA), str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))

    assert_rows(written_df.select("doc_id", "text"), rows)
    assert Counter(rows_of(written_df.select("shard"))) == {
        (0,): 10,
        (1,): 10,
        (2,): 10,
    }
