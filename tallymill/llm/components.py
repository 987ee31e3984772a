"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, min_by

from tallymill.llm.batches import Columns, map_arrow_partitions
from tallymill.llm.hashing import mix
from tallymill.scaling import broadcast_if_small
from tallymill.session import new_work_path
from tallymill.sources.filesystem import escape_glob

# About one million edges.
_BATCHES_AT_ONCE = 100


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its ``label`` from ``labels``, if it has one."""
    mapping_df = labels.select(
        col("node").alias(column), col("label").alias("new_label")
    )
    joined_df = df.join(mapping_df, column, "left")
    return joined_df.withColumn(column, coalesce("new_label", column)).drop("new_label")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and its component ``label`` for each node in a (``node``, ``other``) edge list.

    Nodes share a label if and only if they are connected, and the label is one of those nodes. In
    each iteration, tasks find the components of their local edges, and every node is contracted
    into its lowest-ranked reachable node under a new pseudo-random ranking. Even a chain therefore
    shrinks by a constant factor, and the edges of high-degree nodes are reduced map-side.
    """
    edges = _written(edges.select("node", "other"))
    label_maps: list[DataFrame] = []
    while not label_maps or not edges.isEmpty():
        find_roots = partial(_local_roots, step=len(label_maps))
        roots_df = map_arrow_partitions(
            edges, find_roots, "node long, root long, rank long"
        )
        min_roots_df = roots_df.groupBy("node").agg(
            min_by("root", "rank").alias("label")
        )
        label_maps.append(broadcast_if_small(min_roots_df))
        contracted_df = relabel(
            relabel(edges, "node", label_maps[-1]), "other", label_maps[-1]
        )
        edges = _written(contracted_df.filter(col("node") != col("other")).distinct())
    labels = label_maps[0]
    for label_map in label_maps[1:]:
        labels = relabel(labels, "label", label_map)
    return _written(labels.select("node", "label"))


def _local_roots(task: Iterable[pa.RecordBatch], step: int) -> Iterator[Columns]:
    """Yield each node's reachable ``root`` with the lowest ``rank``, per bounded chunk of edges."""
    batches = iter(task)
    while buffered_batches := list(islice(batches, _BATCHES_AT_ONCE)):
        edges = pa.Table.from_batches(buffered_batches)
        nodes, endpoints = np.unique(np.concatenate(edges.columns), return_inverse=True)
        ranks = mix(mix(nodes.view(np.uint64)) + np.uint64(step)).view(np.int64)
        rank_order = np.argsort(ranks)
        roots = rank_order[
            _min_reachable_nodes(
                np.argsort(rank_order)[endpoints].reshape(2, -1), len(nodes)
            )
        ]
        yield {"node": nodes[rank_order], "root": nodes[roots], "rank": ranks[roots]}


def _min_reachable_nodes(endpoints: np.ndarray, num_nodes: int) -> np.ndarray:
    """Find the smallest node reachable from each node, using union-find with path compression."""
    parent = np.arange(num_nodes)
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        endpoints = parent[endpoints]
    return parent


def _written(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared work directory and read it back.

    A checkpoint would preserve Spark's size estimate. Each join multiplies these estimates, so after
    a few iterations the planner would spend minutes on numbers with millions of digits.
    """
    path = new_work_path(df.sparkSession, "links")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))
