"""Assign rows to shards by weighted rendezvous hashing over a tree of regions, racks and shards.

Each row is routed down from the root. At each level, the row's key and each child's name are hashed
to an exponential score with a rate equal to the child's weight, and the lowest score is selected.
Shards therefore receive rows in proportion to their weights. Scores are independent of siblings, so
when weights change, rows move only into, out of or within the subtrees whose weights changed.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    from_json,
    lit,
    log,
    pmod,
    row_number,
    struct,
    transform,
    xxhash64,
)

from tallymill.llm.frames import let, deterministic_uniform
from tallymill.scaling import broadcast_if_small

LANES = 1024

_LEVELS = 3


class Shard(NamedTuple):
    """A shard's position in the tree and its relative weight. A weight of 0 drains the shard."""

    region: int
    rack: int
    number: int
    weight: float = 1.0


@dataclass(frozen=True)
class ShardTree:
    """The shard topology. A rack's or region's weight is the sum of its shards' weights."""

    shards: tuple[Shard, ...]

    def __post_init__(self) -> None:
        weights = [shard.weight for shard in self.shards]
        if not any(weights) or min(weights) < 0:
            raise ValueError("No weight may be negative, and one must be positive.")
        if len({shard.number for shard in self.shards}) < len(self.shards):
            raise ValueError("Each shard needs a number of its own.")

    @classmethod
    def regular(
        cls, regions: int, racks_per_region: int, shards_per_rack: int
    ) -> ShardTree:
        """Build a tree of equally weighted shards, numbered from 0."""
        per_region = racks_per_region * shards_per_rack
        shard_numbers = range(regions * per_region)
        return cls(
            tuple(
                Shard(n // per_region, n // shards_per_rack, n) for n in shard_numbers
            )
        )

    def grown(self, weight: float = 1.0) -> ShardTree:
        """Return a tree with one extra shard in a new region, so rows move only to that shard.

        Adding it to an existing rack would also move rows to the other shards in that region.
        """
        max_ids = (
            max(shard[level] for shard in self.shards) for level in range(_LEVELS)
        )
        return ShardTree(
            (*self.shards, Shard(*(max_id + 1 for max_id in max_ids), weight))
        )

    def shard_of(self, key: Column) -> Column:
        """Return the shard number for a key. Equal keys, including nulls, map to the same shard."""
        node_type = "struct<name: int, weight: double>"
        for _ in range(_LEVELS):
            node_type = (
                f"struct<name: int, weight: double, children: array<{node_type}>>"
            )
        active_shards = sorted(shard for shard in self.shards if shard.weight)
        root = from_json(
            lit(json.dumps({"children": _build_subtrees(active_shards, 0)})), node_type
        )
        return _descend(root, key, 0)


def _build_subtrees(shards: Sequence[Shard], level: int) -> list[dict]:
    nodes = []
    for name, group in groupby(shards, lambda shard: shard[level]):
        members = list(group)
        children = _build_subtrees(members, level + 1) if level + 1 < _LEVELS else None
        weight = sum(float(shard.weight) for shard in members)
        nodes.append({"name": name, "weight": weight, "children": children})
    return nodes


def _descend(node: Column, key: Column, level: int) -> Column:
    if level == _LEVELS:
        return node["name"]

    def score_child(child: Column, index: Column) -> Column:
        score = (
            -log(deterministic_uniform(key, lit(level), child["name"]))
            / child["weight"]
        )
        return struct(score.alias("wait"), index.alias("index"))

    best_index = array_min(transform(node["children"], score_child))["index"]
    return let(
        node["children"][best_index], lambda child: _descend(child, key, level + 1)
    )


def assign_shards(
    df: DataFrame,
    tree: ShardTree,
    key: str = "doc_id",
    tie_break: Sequence[str] = ("text",),
    lanes: int = LANES,
) -> DataFrame:
    """Add each row's ``shard`` and ``slot``, its contiguous zero-based index within the shard.

    The shard depends only on the ``key`` column; ``key="text"`` co-locates identical texts. Slots
    are ordered by a hash of the key and the ``tie_break`` columns, so each shard has a reproducible
    pseudo-random order, and rows equal on all of these get adjacent slots. To avoid sorting a whole
    shard in one task, each is numbered in ``lanes`` buckets, offset by their cumulative row counts.
    Existing ``shard`` and ``slot`` columns are replaced.
    """
    row_hash = xxhash64(key, *tie_break)
    passthrough_cols = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    sharded_df = df.select(
        struct(*(f"`{name.replace('`', '``')}`" for name in passthrough_cols)).alias(
            "row"
        ),
        tree.shard_of(col(key)).alias("shard"),
        pmod(row_hash, lit(lanes)).alias("lane"),
        row_hash.alias("draw"),
    )
    cumulative_window = Window.partitionBy("shard").orderBy("lane")
    first_slot = (F.sum("count").over(cumulative_window) - col("count")).alias(
        "first_slot"
    )
    offsets_df = (
        sharded_df.groupBy("shard", "lane").count().select("shard", "lane", first_slot)
    )
    index_in_lane = (
        row_number().over(Window.partitionBy("shard", "lane").orderBy("draw")) - 1
    )
    return sharded_df.join(broadcast_if_small(offsets_df), ["shard", "lane"]).select(
        "row.*", "shard", (col("first_slot") + index_in_lane).alias("slot")
    )


def write_shards(docs: DataFrame, tree: ShardTree, path: str) -> None:
    """Write documents as Parquet to a new directory, partitioned by ``shard``."""
    assign_shards(docs, tree).hint("rebalance", "shard").write.partitionBy(
        "shard"
    ).parquet(path)
