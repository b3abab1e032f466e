"""Graph algorithms whose number of passes is logarithmic in the path length."""

import math
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reusetrace.functions.arrays import to_int64_array, with_columns
from reusetrace.plans.chunks import CHUNK, Chunks, chunk_rows
from reusetrace.plans.scratch import materialize
from reusetrace.plans.skew import salted_join


def resolve_roots(forest: DataFrame, chunks: Chunks) -> DataFrame:
    """Return ``(node, label, depth, root, root_label)`` for a forest of ``(node, label, parent)``.

    Paths are first resolved within each chunk of ``node``. The remaining *entry nodes*, where a
    path enters a chunk, are resolved by pointer doubling. The number of passes is logarithmic in
    the number of chunks that a path visits.
    """
    schema = "node long, label long, depth long, root long, root_label long"
    initial_paths = forest.selectExpr(
        "node",
        "label",
        "int(parent IS NOT NULL) AS depth",
        "coalesce(parent, node) AS root",
        "if(parent IS NULL, label, NULL) AS root_label",
    )
    local_paths = materialize(
        chunks.apply(chunks.spread(initial_paths, "node"), _resolve_local_paths, schema)
    )
    is_unresolved = F.col("root_label").isNull()
    entry_nodes = (
        local_paths.filter(is_unresolved).select(F.col("root").alias("node")).distinct()
    )
    entry_paths = materialize(local_paths.join(entry_nodes, "node", "semi"))
    while not entry_paths.filter(is_unresolved).isEmpty():
        entry_paths = materialize(_extend_paths(entry_paths, entry_paths))
    return _extend_paths(local_paths, entry_paths)


def _extend_paths(paths: DataFrame, entry_paths: DataFrame) -> DataFrame:
    """Extend each path with the path of the entry node where it ends."""
    extensions = entry_paths.select(
        F.col("node").alias("root"),
        F.struct("depth", "root", "root_label").alias("onward"),
    )
    return salted_join(paths, extensions, "root", "left").select(
        "node",
        "label",
        (F.col("depth") + F.coalesce("onward.depth", F.lit(0))).alias("depth"),
        F.coalesce("onward.root", "root").alias("root"),
        F.coalesce("onward.root_label", "root_label").alias("root_label"),
    )


def _resolve_local_paths(paths: pa.Table) -> pa.Table:
    """Extend paths until they reach a root (non-null ``root_label``) or leave the chunk."""
    paths = paths.drop_columns(CHUNK).sort_by("node")
    node, depth, root = (
        to_int64_array(paths, name) for name in ("node", "depth", "root")
    )
    parent_idx = np.minimum(node.searchsorted(root), len(node) - 1)
    has_local_parent = (node[parent_idx] == root) & paths[
        "root_label"
    ].is_null().to_numpy()
    end_idx, hops = (
        np.where(has_local_parent, parent_idx, np.arange(len(node))),
        depth * has_local_parent,
    )
    while (end_idx[end_idx] != end_idx).any():
        end_idx, hops = end_idx[end_idx], hops + hops[end_idx]
    root_columns = {name: paths[name].take(end_idx) for name in ("root", "root_label")}
    return with_columns(paths, {"depth": hops + depth[end_idx], **root_columns})


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for edges ``(a, b)`` with ``a < b``.

    Each task contracts the components of its partition to one representative node, which serves as
    the component ID. Nodes seen by several tasks link their results, forming the next, smaller
    graph. Representatives are chosen by a hash that changes at every level, so long paths shrink by
    a constant factor regardless of node numbering (randomised contraction; Bögeholz et al.,
    ICDE 2020).
    """
    level_labels = []
    edges = materialize(edges)
    for level in count():
        chunks = Chunks.of(edges, "a")
        if level_labels and chunks.rows == 0:
            break
        # Range-partition the first level, since edges usually link neighbouring blocks.
        # Hash-partition later levels into the fewest tasks that can hold the remaining edges.
        num_tasks = math.ceil(chunks.rows / chunk_rows(edges.sparkSession))
        chunk_id = (
            F.pmod(F.hash("a", "b"), num_tasks) if level_labels else chunks.index("a")
        )
        ranked = edges.withColumns(
            {f"{end}_rank": F.xxhash64(end, F.lit(level)) for end in "ab"}
        )
        partitioned = chunks.route(ranked.withColumn(CHUNK, chunk_id))
        members = chunks.apply(
            partitioned, _contract_local_components, "node long, local long"
        )
        rank_window = Window.partitionBy("node").orderBy(
            F.xxhash64("local", F.lit(level)), "local"
        )
        assignments = materialize(
            members.withColumns(
                {
                    "component": F.first("local").over(rank_window),
                    "sighting": F.row_number().over(rank_window),
                }
            )
        )
        level_labels.append(
            assignments.filter("sighting = 1").select("node", "component")
        )
        if level and num_tasks == 1:
            break
        endpoints = F.least("local", "component").alias("a"), F.greatest(
            "local", "component"
        ).alias("b")
        edges = materialize(
            assignments.filter("local != component").select(*endpoints).distinct()
        )

    labels = level_labels.pop()
    for finer_labels in reversed(level_labels):
        merged = salted_join(
            finer_labels, labels.toDF("component", "merged"), "component", "left"
        )
        component = F.coalesce("merged", "component").alias("component")
        labels = materialize(merged.select("node", component))
    return labels


def _contract_local_components(edges: pa.Table) -> pa.Table:
    """Label each connected component of one task's edges with its lowest-ranked node."""
    endpoints = np.concatenate([to_int64_array(edges, "a"), to_int64_array(edges, "b")])
    ranks = np.concatenate(
        [to_int64_array(edges, "a_rank"), to_int64_array(edges, "b_rank")]
    )
    nodes, first_idx, codes = np.unique(
        endpoints, return_index=True, return_inverse=True
    )
    rank_order = np.argsort(ranks[first_idx], kind="stable")
    a, b = np.argsort(rank_order)[codes].reshape(2, -1)
    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pa.table({"node": nodes[rank_order], "local": nodes[rank_order][root]})
