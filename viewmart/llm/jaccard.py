"""Exact Jaccard self-join on word shingles, using a grouped prefix join (Bouros, Ge and Mamoulis, 2012).

1. ``shingles`` sorts each document's shingles by corpus frequency.
2. Documents with the same size and prefix form a *group*. Within a group, documents that differ only in shingles
   unique to them collapse into one *record*, so exact duplicates add no join cost.
3. Groups are packed into *blocks* of bounded size. A pair of blocks whose prefixes share a token is a *tile*.
4. Each task filters a tile's group pairs, expands the candidates and verifies their members. Instead of emitting
   matching pairs (*links*), it returns each record's link count and star edges that preserve connectivity.
5. The connected components of the star edges are the near-duplicate clusters.

Each pair of records is compared in at most one tile, so link counts are exact, and a large cluster is distributed
across many tasks. Counting links within a cluster is the only cost that is quadratic in its number of records.
Shingles and sets are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from viewmart.llm import prefix_groups
from viewmart.llm.components import connected_components
from viewmart.llm.rows import resample_rows, row_key
from viewmart.llm.shingles import shingle_sets
from viewmart.operators.skew import (
    broadcast_if_few,
    salted_join,
    get_shuffle_partitions,
)
from viewmart.sources.scratch import materialize

# A record with more tokens than this counts as multiple records toward the block size.
_TOKENS_PER_RECORD = 512


def _add_signatures(
    docs: DataFrame, shingle_width: int, threshold_pct: int
) -> DataFrame:
    """Compute each document's signature. Its fields are null if the document cannot match any other."""
    schema = StructType.fromDDL(prefix_groups.SIGNATURE_SCHEMA)
    arrow_type = to_arrow_type(schema)

    @F.arrow_udf(schema)
    def compute_signatures(pieces: pa.Array, sizes: pa.Array) -> pa.Array:
        sets = zip(pieces.to_pylist(), sizes.to_pylist())
        return pa.array(
            [
                doc_pieces and prefix_groups.signature(doc_pieces, size, threshold_pct)
                for doc_pieces, size in sets
            ],
            arrow_type,
        )

    is_candidate = 100 * F.col("at_most_shared") >= threshold_pct * F.col("size")
    signatures = shingle_sets(docs, shingle_width).withColumn(
        "signature", compute_signatures(F.when(is_candidate, F.col("pieces")), "size")
    )
    return signatures.select("doc_id", "row_key", "size", "n_rows", "signature.*")


def _assign_blocks(signatures: DataFrame, records_per_block: int) -> DataFrame:
    """Return one row per record with its assigned ``block``. Each anchor gets enough blocks to hold its records, and
    a group is split across blocks only if it does not fit in one."""
    record_cols = ["group", "anchor", "size", "prefix", "short_prefix", "tokens"]
    candidates = signatures.where(F.col("record").isNotNull())
    records = candidates.groupBy("record").agg(
        F.count("*").alias("n_docs"), *[F.first(c).alias(c) for c in record_cols]
    )
    records = materialize(records, "records")

    n_slots = F.sum(F.ceil(F.size("tokens") / 2 / _TOKENS_PER_RECORD))
    n_partitions = F.ceil(n_slots / records_per_block)
    for key in ("anchor", "group"):
        hot_keys = (
            records.groupBy(key)
            .agg(n_partitions.alias(f"{key}_parts"))
            .where(F.col(f"{key}_parts") > 1)
        )
        records = records.join(
            broadcast_if_few(materialize(hot_keys, "crowded")), key, "left"
        )
    records = records.fillna(1, ["anchor_parts", "group_parts"])
    salt = (F.pmod("group", "anchor_parts") + F.pmod("record", "group_parts")) % F.col(
        "anchor_parts"
    )
    return records.select(
        F.xxhash64("anchor", salt).alias("block"),
        *prefix_groups.RECORD_FIELDS,
        "tokens",
    )


def _find_candidate_tiles(records: DataFrame, threshold_pct: int) -> DataFrame:
    """Return ``tile, block`` for the one or two blocks of each tile that may pass the prefix and size filters."""
    prefix = F.transform(
        F.sequence(F.lit(0), F.col("prefix") - 1),
        lambda position: F.col("tokens")[2 * position],
    )
    inverted_index = (
        records.select(
            "block",
            "size",
            "short_prefix",
            F.posexplode(prefix).alias("place", "token"),
        )
        .groupBy("token", "block")
        .agg(
            F.count("*").alias("n_records"),
            F.min("size").alias("least"),
            F.max("size").alias("most"),
            F.bool_or(F.col("place") < F.col("short_prefix")).alias("in_short_prefix"),
        )
    )
    small = inverted_index.where("in_short_prefix").alias("small")
    large = inverted_index.alias("large")
    size_filter = F.expr(
        f"small.least <= large.most AND 100 * small.most >= {threshold_pct} * large.least"
    )
    has_record_pair = F.expr("small.block != large.block OR small.n_records > 1")
    blocks = F.array_distinct(F.sort_array(F.array("small.block", "large.block")))
    tiles = (
        small.join(large, "token")
        .where(size_filter & has_record_pair)
        .select(blocks.alias("tile"))
        .distinct()
    )
    return tiles.select("tile", F.explode("tile").alias("block"))


def _compute_star_edges(records: DataFrame, threshold_pct: int) -> DataFrame:
    """Join all tiles and return ``record, leader, n_links``. Blocks are serialized before being replicated to tiles."""

    @F.arrow_udf("binary")
    def serialize_blocks(blocks: pa.Array) -> pa.Array:
        return pa.array(prefix_groups.pack_blocks(blocks), pa.binary())

    def join_tile_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield prefix_groups.join_tiles(batch["blocks"].to_pylist(), threshold_pct)

    members = F.sort_array(
        F.collect_list(F.struct(*prefix_groups.RECORD_FIELDS, "tokens"))
    ).alias("members")
    blocks = (
        records.groupBy("block")
        .agg(members)
        .select("block", serialize_blocks("members").alias("packed"))
    )
    # Tiles are compute-heavy for their byte size, so partition by id to keep AQE from coalescing the partitions.
    tile_blocks = blocks.join(
        _find_candidate_tiles(records, threshold_pct), "block"
    ).withColumn("task", F.hash("tile"))
    tile_blocks = tile_blocks.repartitionById(get_shuffle_partitions(records), "task")
    tiles = tile_blocks.groupBy("task", "tile").agg(
        F.sort_array(F.collect_list("packed")).alias("blocks")
    )
    star_edges = tiles.mapInArrow(
        join_tile_batches, "record long, leader long, n_links long"
    )
    return star_edges.groupBy("record", "leader").agg(F.sum("n_links").alias("n_links"))


def _dedup_sort_key() -> Column:
    return F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "row_key")


def jaccard_components(
    docs: DataFrame,
    shingle_width: int = 5,
    threshold_pct: int = 80,
    records_per_block: int = 2048,
) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity.

    Returns ``doc_id, n_shingles, component_id, n_links, is_first, n_rows, row_key`` for each document.

    Each document is represented by its distinct shingles of ``shingle_width`` words, with ASCII letters lowercased; a
    shorter text yields one shingle. Two documents are linked if their similarity is at least ``threshold_pct`` percent.
    ``component_id`` is the smallest id in the connected component, and ``is_first`` marks one document with that id.

    A text that is null or has no words has no shingles or links. Rows with the same id and text count as one document
    with ``n_rows`` rows, while different texts with the same id are separate documents. ``component_id`` is null only
    if all ids in the component are null. Other columns are ignored, and empty input produces an empty result.
    """
    if shingle_width < 1 or not 0 < threshold_pct <= 100:
        raise ValueError("width must be positive and percent from 1 to 100")
    signatures = materialize(
        _add_signatures(docs, shingle_width, threshold_pct), "signatures"
    )
    records = materialize(_assign_blocks(signatures, records_per_block), "blocks")
    star_edges = materialize(_compute_star_edges(records, threshold_pct), "stars")
    components = connected_components(
        star_edges.withColumnRenamed("record", "node")
    ).withColumnRenamed("node", "record")
    record_stats = (
        records.select("record", "n_docs")
        .unionByName(star_edges.select("record", "n_links"), allowMissingColumns=True)
        .unionByName(components, allowMissingColumns=True)
        .groupBy("record")
        .agg(
            F.max("n_docs").alias("n_docs"),
            F.sum("n_links").alias("outside"),
            F.max("component").alias("component"),
        )
    )

    # Documents in the same record overlap in exactly its shared shingles, which may not meet the threshold.
    has_internal_links = 100 * F.col("shared") >= threshold_pct * (
        2 * F.col("size") - F.col("shared")
    )
    n_links = F.coalesce("outside", F.lit(0)) + F.when(
        has_internal_links, F.col("n_docs") - 1
    ).otherwise(0)
    component = F.when(n_links > 0, F.coalesce("component", "record")).otherwise(
        F.col("row_key")
    )
    members = salted_join(
        signatures.dropna(subset="record"),
        materialize(record_stats, "facts"),
        "record",
        "row_key",
    ).select(
        "doc_id",
        "row_key",
        "size",
        "n_rows",
        n_links.alias("n_links"),
        component.alias("component"),
    )
    members = materialize(members, "members")
    representatives = materialize(
        members.groupBy("component").agg(F.min(_dedup_sort_key()).alias("first")),
        "firsts",
    )
    singletons = signatures.where(F.isnull("record")).withColumns(
        {"n_links": F.lit(0), "first": _dedup_sort_key()}
    )

    columns = [
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.col("first.doc_id").alias("component_id"),
        "n_links",
        (F.col("first.row_key") == F.col("row_key")).alias("is_first"),
        "n_rows",
        "row_key",
    ]
    return (
        salted_join(members, representatives, "component", "row_key")
        .select(columns)
        .union(singletons.select(columns))
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_width: int = 5, threshold_pct: int = 80
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unchanged row for the first document of each ``jaccard_components`` cluster."""
    components = jaccard_components(docs, shingle_width, threshold_pct)
    counts = components.select(
        "row_key", "n_rows", F.col("is_first").cast("long").alias("copies")
    )
    duplicates = materialize(
        counts.where(F.col("copies") != F.col("n_rows")), "duplicates"
    )
    return resample_rows(docs, row_key("doc_id", "text"), duplicates)
