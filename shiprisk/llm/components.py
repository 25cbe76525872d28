"""Distributed connected components by iterative local contraction.

Each task contracts its partition of the edges into star graphs around local roots. A node seen by multiple tasks
connects their roots, and these connections become the edges of the next, smaller graph. Roots are chosen in hash order,
so even a long chain converges in a logarithmic number of iterations.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiprisk.llm.arrays import mix64
from shiprisk.llm.execution import materialize, prepare_workers
from shiprisk.operators.joins import lookup_join
from shiprisk.sources.scratch import release_staged
from shiprisk.sources.tables import create_local_df

_COMPONENT_SCHEMA = "node bigint, root bigint"


class UnionFind:
    """Union-find over the distinct integers in ``values``, addressed by their indices in that array."""

    def __init__(self, values: np.ndarray):
        _, first_idx, self._node_at = np.unique(
            mix64(values.view(np.uint64)), return_index=True, return_inverse=True
        )
        self.nodes = values[first_idx]
        self._parents = np.arange(len(first_idx))

    @property
    def roots(self) -> np.ndarray:
        """The root of each node in ``nodes``."""
        return self.nodes[self._parents]

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union the sets containing the values at indices ``left[i]`` and ``right[i]`` for each ``i``."""
        left = self._parents[self._node_at[left]]
        right = self._parents[self._node_at[right]]
        while (disjoint := left != right).any():
            left, right = left[disjoint], right[disjoint]
            np.minimum.at(
                self._parents, np.maximum(left, right), np.minimum(left, right)
            )
            while not np.array_equal(
                grandparents := self._parents[self._parents], self._parents
            ):
                self._parents = grandparents
            left = self._parents[left]
            right = self._parents[right]


def connected_components(edges: DataFrame, links_per_task: int = 250_000) -> DataFrame:
    """Return ``node`` and ``root`` for each node in the undirected ``edges`` (bigint columns ``a`` and ``b``).

    Nodes share a root, itself a member of the component, if and only if they are connected. Each iteration is staged in
    the shared scratch directory. A task holds about ``links_per_task`` edges at a time, regardless of degree skew.
    """
    spark = edges.sparkSession
    prepare_workers(spark)
    contractions = []
    edges = materialize(edges.select("a", "b").distinct(), "links")
    while num_edges := edges.count():
        partitioned = edges.repartition(math.ceil(num_edges / links_per_task), "a")
        stars = partitioned.mapInArrow(
            lambda batches: _contract_edges(batches, 2 * links_per_task),
            _COMPONENT_SCHEMA,
        )
        node_roots = stars.groupBy("node").agg(
            F.min("root").alias("root"), F.collect_set("root").alias("local_roots")
        )
        contractions.append(materialize(node_roots, "stars"))
        release_staged(edges)
        root_edges = contractions[-1].select(
            F.explode("local_roots").alias("a"), F.col("root").alias("b")
        )
        edges = materialize(root_edges.filter("a != b").distinct(), "links")

    roots = create_local_df(spark, [], _COMPONENT_SCHEMA)
    for stars in reversed(contractions):
        resolved_roots = roots
        joined = lookup_join(
            stars.select("node", "root"),
            resolved_roots.toDF("root", "final"),
            "root",
            "left",
        )
        roots = materialize(
            joined.select("node", F.coalesce("final", "root").alias("root")),
            "components",
        )
        release_staged(stars, resolved_roots)
    release_staged(edges)
    return roots


def _contract_edges(
    batches: Iterator[pa.RecordBatch], max_edges: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        buffer, num_edges = [batch], len(batch)
        while num_edges < max_edges and (next_batch := next(batches, None)) is not None:
            buffer.append(next_batch)
            num_edges += len(next_batch)
        union_find = UnionFind(
            np.concatenate(
                [chunk[column].to_numpy() for column in ("a", "b") for chunk in buffer]
            )
        )
        union_find.link(np.arange(num_edges), np.arange(num_edges, 2 * num_edges))
        yield pa.record_batch({"node": union_find.nodes, "root": union_find.roots})
