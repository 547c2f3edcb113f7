"""Link documents with similar shingle sets and cluster them into connected components.

1. Identical sets are deduplicated into one *node*, so each exact duplicate costs only one row.
2. In each size band, a node keeps its rarest keys (prefix filtering); see :mod:`.shingles`. For each key, it joins
   the *group* of the minimum node that also kept it. Most nodes share no such key and are pruned here, even if they
   have boilerplate in common.
3. In a large group, near duplicates of one text form a *core*, which needs no pairwise comparison; see :mod:`.cores`.
4. A large group is partitioned into chunks, and each pair of chunks is a *tile* of bounded size; see :mod:`.tiles`.
5. Tiles and cores return a spanning forest of their links, whose connected components are the result.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh3_128_digest

from spintally.llm.jaccard.cores import Cliques, Stars, find_cores
from spintally.llm.jaccard.shingles import (
    BAND_BITS,
    SimilarityConfig,
    partition_signatures,
    shingle_sets,
)
from spintally.llm.jaccard.tiles import TILE_RESULT_SCHEMA, join_tile
from spintally.llm.tables import (
    join_by_size,
    with_text_key,
    materialize_with_size,
    text_key,
)
from spintally.llm.words import bounded_slices
from spintally.operators.graph import connected_components
from spintally.operators.joins import lookup
from spintally.scratch import materialize, save, saved
from spintally.session import scoped_settings
from spintally.sources.parquet import create_empty_dataframe

# A chunk holds about CHUNK_SETS sets, or fewer if their total size would exceed CHUNK_SHINGLES.
CHUNK_SETS = 512
CHUNK_SHINGLES = 2**19

# Every step is materialized, so its shuffle files can be deleted without waiting for garbage collection.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_GROUP_KEYS = ["band", "leader"]
_SKETCH_SCHEMA = "doc_id long, text_key binary, set_key binary, n_shingles long, spare map<int,int>, keys array<long>"


def jaccard_join(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_sets: int = CHUNK_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs``.

    ``n_links`` is the number of other rows similar to it, and ``component_id`` is the minimum id in its connected
    component. Text is split on ASCII whitespace, and only A-Z are lowercased. The join is exact, barring collisions
    of 64-bit shingle hashes, and texts are not truncated.

    Null or blank texts have no shingles and no links. Duplicate rows link like any other identical texts.
    ``component_id`` is null only if every id in the component is null. Extra columns are ignored, and empty input
    yields no rows.
    """
    clustered = _assign_components(docs, Cliques(similarity), chunk_sets)
    return clustered.select(
        "doc_id", "n_shingles", col("first.doc_id").alias("component_id"), "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    chunk_sets: int = CHUNK_SETS,
) -> DataFrame:
    """Deduplicate ``docs``, keeping unlinked rows and one minimum-id row per component. Preserves all columns."""
    linked = _assign_components(docs, Stars(similarity), chunk_sets).filter(
        col("n_links") > 0
    )
    canonical_keys = materialize_with_size(
        linked.select("text_key", "first").distinct(), "group-firsts"
    )
    joined = join_by_size(with_text_key(docs), canonical_keys, "text_key", "left")
    is_canonical = col("doc.doc_id").eqNullSafe(col("first.doc_id")) & (
        col("text_key") == col("first.text_key")
    )
    canonical_docs = (
        joined.filter(is_canonical)
        .groupBy("text_key")
        .agg(min_by("doc", to_json("doc")).alias("doc"))
    )
    return (
        joined.filter(col("first").isNull())
        .select("doc.*")
        .union(canonical_docs.select("doc.*"))
    )


def _assign_components(
    docs: DataFrame, strategy: Cliques | Stars, chunk_sets: int
) -> DataFrame:
    """Return each row with its ``n_links`` and the id and text key of its component's canonical row (``first``).

    With :class:`Stars`, ``n_links`` only indicates whether the row has any links.
    """
    texts = docs.select(col("doc_id").cast("long"), text_key(), "text")
    row_key = struct(col("doc_id").isNull().alias("lacks_id"), "doc_id", "text_key")
    sketched = texts.mapInArrow(
        partial(_compute_sketches, strategy.similarity), _SKETCH_SCHEMA
    )
    with scoped_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        # Node ids are assigned on write and only read back afterwards, so task recomputation cannot change them.
        with saved(
            sketched.withColumn("node", monotonically_increasing_id()), "sketches"
        ) as sketches:
            rows = materialize(sketches.rows.drop("keys"), "shingle-counts")
            by_set = rows.filter(col("n_shingles") > 0).groupBy("set_key", "n_shingles")
            node_aggs = [
                F.min("node").alias("node"),
                count("*").alias("copies"),
                F.min(row_key).alias("first"),
            ]
            nodes = materialize(
                by_set.agg(*node_aggs, any_value("spare").alias("spare")),
                "distinct-sets",
            )
            members = materialize(
                _candidate_group_members(sketches.rows, nodes), "group-members"
            )

        forests = _find_links(members, texts, strategy, chunk_sets)
    components = connected_components(
        forests.select(col("node").alias("src"), col("root").alias("dst"))
    )
    link_counts = forests.groupBy("node").agg(F.sum("links").alias("links"))

    node_components = nodes.join(
        components.join(link_counts, "node"), "node", "left"
    ).select(
        "set_key",
        "first",
        coalesce("component", "node").alias("component"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )
    linked = node_components.filter(col("n_links") > 0)
    canonical_keys = linked.groupBy("component").agg(F.min("first").alias("first"))
    return lookup(
        rows,
        lookup(linked.drop("first"), canonical_keys, "component"),
        "set_key",
        "left",
    ).withColumns(
        {"first": coalesce("first", row_key), "n_links": coalesce("n_links", lit(0))}
    )


def _candidate_group_members(sketches: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one row per candidate node and ``band``, with the sorted ``leaders`` of its groups in that band."""
    band = pmod("key", lit(2**BAND_BITS)).cast("int").alias("band")
    keys = sketches.select("node", explode("keys").alias("key"))
    key_counts = (
        keys.groupBy("key").agg(count("*").alias("holders")).filter(col("holders") > 1)
    )
    keys_by_frequency = sort_array(collect_list(struct("holders", "key")))["key"]
    # Repartition first: a node's keys are spread across tasks, so partial aggregation would only enlarge the shuffle.
    keys_with_counts = lookup(
        keys, materialize(key_counts, "shared-keys"), "key"
    ).repartition("node")
    shared_keys = keys_with_counts.groupBy("node", band).agg(
        keys_by_frequency.alias("shared")
    )

    # Unique keys sort first and need no rows. The spare keys sort last and are dropped.
    prefix = F.slice(
        "shared", 1, greatest(F.size("shared") - col("spare")[col("band")], lit(0))
    )
    node_cols = ["node", "n_shingles", "copies", "first.text_key"]
    prefix_keys = materialize(
        shared_keys.join(nodes, "node").select(
            *node_cols, explode(prefix).alias("key")
        ),
        "kept-keys",
    )
    leaders = (
        prefix_keys.groupBy("key")
        .agg(when(count("*") > 1, F.min("node")).alias("leader"))
        .dropna()
    )
    by_band = lookup(prefix_keys, leaders, "key").groupBy(
        *prefix_keys.drop("key").columns, band
    )
    return by_band.agg(sort_array(collect_set("leader")).alias("leaders"))


def _find_links(
    members: DataFrame, texts: DataFrame, strategy: Cliques | Stars, chunk_sets: int
) -> DataFrame:
    """Return all links between ``members``, from both cores and tiles, as :data:`.tiles.TILE_RESULT_SCHEMA` rows."""
    similarity = strategy.similarity
    capacity = greatest(
        least(lit(chunk_sets), CHUNK_SHINGLES / F.pow(lit(2), "band")), lit(1)
    )
    memberships = members.select("*", posexplode("leaders").alias("position", "leader"))
    group_sizes = memberships.groupBy(*_GROUP_KEYS).agg(count("*").alias("seats"))
    oversized_groups = save(
        group_sizes.filter(col("seats") > capacity), "crowded-groups"
    )

    member_keys = materialize_with_size(
        members.select("text_key").distinct(), "wanted-texts"
    )
    with saved(
        join_by_size(
            texts.select("text_key", "text"), member_keys, "text_key", "left_semi"
        ).distinct(),
        "texts",
    ) as member_texts:
        cores = create_empty_dataframe(members.sparkSession, TILE_RESULT_SCHEMA)
        if oversized_groups.row_count:
            by_node = lookup(memberships, oversized_groups.rows, _GROUP_KEYS).groupBy(
                "node", "n_shingles", "copies", "text_key"
            )
            families = materialize_with_size(
                by_node.agg(F.min("leader").alias("family")), "family-members"
            )
            with saved(
                join_by_size(member_texts.rows, families, "text_key"), "crowd"
            ) as core_candidates:
                cores = find_cores(core_candidates.rows, strategy)
        memberships = lookup(
            memberships, cores.select("node", col("root").alias("core")), "node", "left"
        )
        sets = member_texts.rows.mapInArrow(
            partial(_serialize_shingle_sets, similarity),
            "text_key binary, shingles binary",
        )
        # Force a shuffle join: near duplicates compress so well that Spark might broadcast the sets based on file size.
        assignments = deal_tiles(memberships, capacity).hint("shuffle_hash")
        tiles = (
            lookup(assignments, sets, "text_key")
            .drop("text_key")
            .groupBy(*_GROUP_KEYS, "low", "high")
        )
        forests = tiles.applyInArrow(
            lambda tile: join_tile(tile, similarity), TILE_RESULT_SCHEMA
        )
        return materialize(forests.union(cores), "forests")


def deal_tiles(seats: DataFrame, capacity: Column) -> DataFrame:
    """Replicate each group membership to every tile (``band``, ``leader``, ``low``, ``high``) of its ``chunk``.

    The largest core of an oversized group is assigned the last chunks. These are paired with the remaining (``open``)
    chunks but not with each other, so a group contained in a single core produces no tiles.
    """
    core_sizes = seats.groupBy(*_GROUP_KEYS, "core").agg(count("*").alias("seats"))
    largest_core = F.max(when(col("core").isNotNull(), struct("seats", "core")))
    main_core = when(
        (F.sum("seats") > capacity) | (F.sum("seats") == largest_core["seats"]),
        largest_core,
    )
    main_core_size = coalesce(main_core["seats"], lit(0))
    groups = core_sizes.groupBy(*_GROUP_KEYS).agg(
        main_core["core"].alias("main_core"),
        ceil((F.sum("seats") - main_core_size) / capacity).alias("open"),
        ceil(main_core_size / capacity).alias("settled"),
    )

    in_main_core = col("core") == col("main_core")
    text_hash = xxhash64("text_key")
    open_chunk_count = col("open")
    chunk = when(
        in_main_core, open_chunk_count + pmod(text_hash, col("settled"))
    ).otherwise(pmod(text_hash, open_chunk_count))
    tile_count = when(in_main_core, open_chunk_count).otherwise(
        open_chunk_count + col("settled")
    )
    assignments = (
        lookup(seats, groups.filter(col("open") > 0), _GROUP_KEYS)
        .withColumn("chunk", chunk)
        .withColumn("other", explode(sequence(lit(0), tile_count - 1)))
    )
    return assignments.select(
        *seats.drop("leaders", "position", "core").columns,
        "chunk",
        least("chunk", "other").alias("low"),
        greatest("chunk", "other").alias("high"),
        F.slice("leaders", 1, col("position")).alias("earlier"),
        coalesce("core", "node").alias("core"),
    )


def _compute_sketches(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def compute_keys(shingles: np.ndarray) -> np.ndarray | None:
        by_band = [
            partition_signatures(shingles, band, similarity.parts(band))
            for band in similarity.bands(len(shingles))
        ]
        return np.concatenate(by_band) if by_band else None

    for batch in bounded_slices(batches):
        sets = list(shingle_sets(batch["text"], similarity.words))
        sizes = [len(shingles) for shingles in sets]
        spare_counts = [
            [
                (band, similarity.spare_keys(size, band))
                for band in similarity.bands(size)
            ]
            for size in sizes
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_key": batch["text_key"],
                "set_key": pa.array(
                    [xxh3_128_digest(shingles) for shingles in sets], pa.binary()
                ),
                "n_shingles": pa.array(sizes, pa.int64()),
                "spare": pa.array(spare_counts, pa.map_(pa.int32(), pa.int32())),
                "keys": pa.array(
                    [compute_keys(shingles) for shingles in sets], pa.list_(pa.int64())
                ),
            }
        )


def _serialize_shingle_sets(
    similarity: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in bounded_slices(batches):
        serialized = [
            shingles.tobytes()
            for shingles in shingle_sets(batch["text"], similarity.words)
        ]
        yield pa.record_batch(
            {
                "text_key": batch["text_key"],
                "shingles": pa.array(serialized, pa.binary()),
            }
        )
