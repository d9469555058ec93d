"""Connected components of a graph with numeric node ids.

The algorithm alternates small-star and large-star steps (Kiveris et al., 2014), which converge in a number of
iterations that is polylogarithmic in the component size. In addition, each task locally merges the nodes
that are already connected within its partition.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from citelake import scratch
from citelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

STAR_SCHEMA = "node long, root long"


def connected_components(
    edges_df: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Map each connected ``node`` to its ``root``, the smallest node id in its component.

    ``edges_df`` has two node id columns and is treated as undirected. Duplicate edges, self-loops and edges
    with a null endpoint are ignored. Roots do not get a row of their own.
    """
    spark = edges_df.sparkSession
    edges_df = edges_df.select(
        greatest(*edges_df.columns).alias("node"),
        least(*edges_df.columns).alias("root"),
    )
    edges_df = edges_df.filter(col("node") != col("root"))
    while True:
        staged = scratch.StagedTable(edges_df, "links", size=count("*"))
        num_partitions = max(1, math.ceil(staged.totals["size"] / edges_per_task))
        # The first contraction leaves at most one edge per node and partition, so hub nodes can't skew the second.
        contracted_df = (
            staged.read(spark)
            .repartition(num_partitions)
            .mapInArrow(_contract_partition, STAR_SCHEMA)
        )
        stars_df = scratch.stage(
            contracted_df.repartition(num_partitions, "node").mapInArrow(
                _contract_partition, STAR_SCHEMA
            ),
            "stars",
        )
        if _are_disjoint_stars(stars_df):
            return stars_df
        edges_df = _skip_to_grandparents(stars_df)


def compute_star_edges(src: np.ndarray, dst: np.ndarray) -> pa.RecordBatch:
    """Reduce an in-memory edge list to a minimal set of node-to-root edges with the same components, in ``STAR_SCHEMA``."""
    nodes, endpoint_indices = np.unique(
        np.concatenate([src, dst]).astype(np.int64), return_inverse=True
    )
    roots = np.arange(len(nodes))
    src, dst = np.split(endpoint_indices, 2)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if partition_batches := list(batches):
        yield compute_star_edges(
            *(
                column.to_numpy()
                for column in pa.Table.from_batches(partition_batches).columns
            )
        )


def _are_disjoint_stars(stars_df: DataFrame) -> bool:
    """Return True if no node has multiple roots and no root has a root of its own."""
    endpoints_df = stars_df.select(
        posexplode(array("root", "node")).alias("is_member", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_member").alias("is_member"), count("*").alias("uses")
    )
    return degrees_df.filter("is_member = 1 AND uses > 1").isEmpty()


def _skip_to_grandparents(stars_df: DataFrame) -> DataFrame:
    parents_df = stars_df.groupBy("node").agg(F.min("root")).toDF("root", "grandparent")
    return stars_df.join(parents_df, "root", "left").select(
        "node", coalesce("grandparent", "root").alias("root")
    )
