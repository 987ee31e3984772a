"""Near-duplicate detection using SetSketch LSH banding, verified against full shingle sets.

Exact duplicates collapse into one *node*. Nodes with a matching band of registers share a *bucket*,
and every pair in a bucket must be either connected or ruled out. This takes two passes, without
materialising all candidate pairs:

1. Each node is shuffled once into a bounded-size *block* within its largest bucket, and each block
   is searched independently. A few replicated nodes connect the blocks of a hot bucket, so a
   cluster of near duplicates merges into one group at a cost linear in its size.
2. If a bucket still spans multiple groups, nodes outside its largest group probe every other block
   that overlaps the bucket. This resolves all remaining pairs, with no cap on comparisons.

Templated texts can create hot buckets without being near duplicates. An exact similarity bound,
based on the shingles unique to each text, prunes them from the second pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    floor,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from tallymill.llm.batches import map_texts
from tallymill.llm.components import connected_components, relabel
from tallymill.llm.frames import (
    MAX_BROADCAST_DOCUMENTS,
    IDENTITY_COLUMNS,
    texts_with_identity,
    filter_kept_documents,
    checkpoint_and_cleanup,
    deterministic_uniform,
)
from tallymill.llm.near_links import SimilarityConfig
from tallymill.llm.set_sketch import band_key
from tallymill.scaling import broadcast_if_small

BLOCK_SIZE = 256

# A text uses one extra slot in its block for every this many bytes.
_BYTES_PER_SLOT = 8192
_REPLICAS_PER_BLOCK = 8
_HOT_BUCKET_SIZE = 32


def near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Texts are split on ASCII whitespace, with A-Z lowercased. ``component_id`` is the minimum
    ``doc_id`` in the connected component, and is null only if all its IDs are null. Exactly one row
    per component is kept, even if that row is duplicated. Null or blank texts have no shingles and
    never match. Each task compares about ``block_size`` texts against ``block_size`` others.
    """
    return _dedup_decisions(docs, config, block_size).drop(*IDENTITY_COLUMNS)


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by :func:`near_duplicate_groups`, preserving all columns."""
    return filter_kept_documents(docs, _dedup_decisions(docs, config, BLOCK_SIZE))


def _dedup_decisions(
    docs: DataFrame, config: SimilarityConfig, block_size: int
) -> DataFrame:
    texts = texts_with_identity(docs)
    sketches_df = map_texts(
        texts.withColumn("places", 1 + floor(length("text") / _BYTES_PER_SLOT)),
        config.sketch,
        "doc_id long, id long, tag long, places long, digest binary, n_shingles long,"
        " registers binary",
    )
    indexed_df = checkpoint_and_cleanup(
        sketches_df.withColumn("row_no", monotonically_increasing_id())
    )
    row_key = struct(*IDENTITY_COLUMNS, "row_no", "doc_id")
    nodes_df = checkpoint_and_cleanup(
        indexed_df.filter(col("n_shingles") > 0)
        .groupBy("digest")
        .agg(
            F.min(row_key).alias("first"),
            count("*").alias("copies"),
            first("places").alias("places"),
            first("registers").alias("registers"),
        )
        .withColumn("node", col("first.row_no"))
    )
    representatives_df = _select_representatives(
        nodes_df, _label_components(nodes_df, texts, config, block_size)
    )
    representative = coalesce("keeper", row_key)
    return indexed_df.join(
        broadcast_if_small(representatives_df), "digest", "left"
    ).select(
        "doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (representative["row_no"] == col("row_no")).alias("kept"),
        *IDENTITY_COLUMNS,
    )


def _select_representatives(nodes_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Return the representative row for each ``digest`` that has exact or near duplicates."""
    duplicates_df = checkpoint_and_cleanup(
        nodes_df.select("node", "digest", "first", "copies")
        .join(labels_df.hint("merge"), "node", "left")
        .filter(col("label").isNotNull() | (col("copies") > 1))
        .select("digest", "first", coalesce("label", "node").alias("label"))
    )
    representatives_df = duplicates_df.groupBy("label").agg(
        F.min("first").alias("keeper")
    )
    return duplicates_df.join(broadcast_if_small(representatives_df), "label").select(
        "digest", "keeper"
    )


def _label_components(
    nodes_df: DataFrame, texts: DataFrame, config: SimilarityConfig, block_size: int
) -> DataFrame:
    """Return ``node`` and its component ``label`` for nodes with at least one edge."""
    members = _shared_buckets(nodes_df, config)
    primary_df, replicas_df = _assign_blocks(members, block_size)
    candidates_df = _candidate_texts(
        nodes_df.join(primary_df, "node", "left_semi"), texts, config
    )

    def find_edges(assignments_df: DataFrame) -> DataFrame:
        tiles = assignments_df.join(candidates_df.hint("merge"), "node").groupBy("tile")
        return tiles.applyInArrow(
            lambda tile: config.tile_links(tile), "node long, other long"
        )

    initial_tiles_df = (
        primary_df.unionByName(replicas_df)
        .distinct()
        .selectExpr(
            "node",
            "block AS tile",
            "node AS group",
            "true AS is_guest",
            "true AS is_host",
        )
    )
    labels_df = connected_components(find_edges(initial_tiles_df))
    node_groups_df = relabel(
        primary_df.withColumn("group", col("node")), "group", labels_df.hint("merge")
    )
    unresolved_df = _prune_candidates(
        _unresolved_buckets(members, node_groups_df), candidates_df, config, block_size
    )
    remaining_edges_df = find_edges(_guest_seats(unresolved_df, block_size))
    return connected_components(
        remaining_edges_df.unionByName(labels_df.withColumnRenamed("label", "other"))
    )


def _shared_buckets(nodes_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``bucket``, bucket ``size``, ``node`` and ``places`` for buckets with multiple nodes."""
    bands_df = nodes_df.withColumn("band", explode(lit(list(range(config.bands)))))
    bucket = band_key(col("registers"), col("band"), config.band_width)
    members = bands_df.select(bucket.alias("bucket"), "node", "places")
    bucket_sizes_df = (
        members.groupBy("bucket").agg(count("*").alias("size")).filter(col("size") > 1)
    )
    return checkpoint_and_cleanup(
        members.join(checkpoint_and_cleanup(bucket_sizes_df).hint("merge"), "bucket")
    )


def _split_counts(rows: DataFrame, key: str, block_size: int) -> DataFrame:
    """Return the number of bounded-size splits (``parts``) needed for each key."""
    num_splits = ceil(F.sum("places") / block_size).alias("parts")
    return broadcast_if_small(rows.groupBy(key).agg(num_splits))


def _salt(key: str) -> Column:
    return pmod(xxhash64(key, "node"), col("parts"))


def _assign_blocks(members: DataFrame, block_size: int) -> tuple[DataFrame, DataFrame]:
    """Return the primary and replica block assignments, both as ``node`` and ``block``."""
    primary_buckets_df = checkpoint_and_cleanup(
        members.groupBy("node", "places").agg(
            F.max(struct("size", "bucket"))["bucket"].alias("bucket")
        )
    )
    splits_df = _split_counts(primary_buckets_df, "bucket", block_size)
    block = xxhash64("bucket", _salt("bucket")).alias("block")
    is_replica = deterministic_uniform("node", "bucket") * col(
        "size"
    ) < _REPLICAS_PER_BLOCK * col("parts")
    hot_buckets_df = members.filter(col("size") > _HOT_BUCKET_SIZE).join(
        splits_df, "bucket"
    )
    primary_df = checkpoint_and_cleanup(
        primary_buckets_df.join(splits_df, "bucket").select("node", block)
    )
    return primary_df, hot_buckets_df.filter(is_replica).select("node", block)


def _candidate_texts(
    nodes_df: DataFrame, texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the text and sketch of each given node."""
    node_keys_df = broadcast_if_small(
        nodes_df.select("first.id", "first.tag", "node"), MAX_BROADCAST_DOCUMENTS
    )
    node_texts_df = (
        texts.join(node_keys_df, IDENTITY_COLUMNS)
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    schema = "node long, text binary, n_shingles long, registers binary"
    return checkpoint_and_cleanup(map_texts(node_texts_df, config.sketch, schema))


def _unresolved_buckets(members: DataFrame, node_groups_df: DataFrame) -> DataFrame:
    """Return members of buckets that span multiple groups, with the largest group as ``leader``."""
    member_groups_df = members.join(broadcast_if_small(node_groups_df), "node")
    largest_groups_df = (
        member_groups_df.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "group"))["group"].alias("leader"),
            count("*").alias("n"),
        )
        .filter(col("n") > 1)
        .drop("n")
    )
    return checkpoint_and_cleanup(
        member_groups_df.join(broadcast_if_small(largest_groups_df), "bucket")
    )


def _prune_candidates(
    members: DataFrame,
    candidates_df: DataFrame,
    config: SimilarityConfig,
    block_size: int,
) -> DataFrame:
    """Drop members that cannot match within their bucket, and add an ``is_close`` flag.

    A shingle unique to one member counts towards the union of each of its pairs but never the
    intersection, so the Jaccard threshold limits how many a member can have. A member over the
    limit has no match, and two members that each exceed half of it cannot match each other. At
    least one member of every matching pair is therefore flagged ``is_close``. Shingles are counted
    only in buckets larger than a block, where counting is cheaper than comparing pairs.
    """
    is_large = col("size") > block_size
    large_df = members.filter(is_large)
    small_df = members.filter(~is_large)
    small_df = small_df.withColumn("is_close", lit(True))
    if large_df.isEmpty():
        return small_df
    node_ids_df = broadcast_if_small(
        large_df.select("node").distinct(), MAX_BROADCAST_DOCUMENTS
    )
    unique_counts_df = _count_unique_shingles(
        candidates_df.join(node_ids_df, "node", "left_semi"), config
    )
    scaled_unique = config.percent * col("own")
    scaled_limit = (100 - config.percent) * (col("n_shingles") - col("own"))
    dissimilar_df = unique_counts_df.filter(2 * scaled_unique > scaled_limit).select(
        "node", (scaled_unique > scaled_limit).alias("is_alone")
    )
    eligible_df = large_df.join(
        broadcast_if_small(dissimilar_df), "node", "left"
    ).filter("is_alone IS NOT TRUE")
    is_close = isnull("is_alone").alias("is_close")
    return checkpoint_and_cleanup(
        small_df.unionByName(eligible_df.select(*members.columns, is_close))
    )


def _count_unique_shingles(nodes_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return ``node``, ``n_shingles`` and the unshared shingle count ``own``, where it is nonzero."""
    schema = "node long, n_shingles long, hashes array<long>"
    hashes_df = map_texts(
        nodes_df["node", "n_shingles", "text"], config.shingle_hashes, schema
    )
    node_aggs = [F.min(name).alias(name) for name in ("node", "n_shingles")]
    return (
        hashes_df.withColumn("shingle", explode("hashes"))
        .groupBy("shingle")
        .agg(count("*").alias("holders"), *node_aggs)
        .filter(col("holders") == 1)
        .groupBy("node", "n_shingles")
        .agg(count("*").alias("own"))
    )


def _guest_seats(members: DataFrame, block_size: int) -> DataFrame:
    """Build tiles pairing each target block (``is_host``) with a bounded set of probes (``is_guest``).

    Probes flagged ``is_close`` go to every other block that overlaps their bucket, so the rest only
    need the blocks containing ``is_close`` members of the largest group.
    """
    needs_all_probes = bool_or(col("is_close") & (col("group") == col("leader"))).alias(
        "awaits_all"
    )
    bucket_blocks_df = checkpoint_and_cleanup(
        members.groupBy("bucket", "block").agg(needs_all_probes)
    )
    probes_df = checkpoint_and_cleanup(
        members.filter(col("group") != col("leader"))
        .withColumnRenamed("block", "home")
        .join(bucket_blocks_df.hint("merge"), "bucket")
        .filter((col("block") != col("home")) & (col("is_close") | col("awaits_all")))
        .select("block", "node", "group", "places")
        .distinct()
    )
    splits_df = _split_counts(probes_df, "block", block_size)
    targets_df = members.select("block", "node", "group").distinct()
    all_salts = explode(sequence(lit(0).cast("long"), col("parts") - 1))

    def assign_tiles(nodes_df: DataFrame, salt: Column, is_probe: bool) -> DataFrame:
        salted_df = nodes_df.join(splits_df, "block").withColumn("part", salt)
        role_flags = lit(is_probe).alias("is_guest"), lit(not is_probe).alias("is_host")
        return salted_df.select(
            "node", xxhash64("block", "part").alias("tile"), "group", *role_flags
        )

    return assign_tiles(probes_df, _salt("block"), True).unionByName(
        assign_tiles(targets_df, all_salts, False)
    )
