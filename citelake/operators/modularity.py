"""Louvain community detection: maximise modularity by local moves and graph contraction (Blondel et al., 2008).

Label propagation may not converge, and one highly cited work can spread its label over most of a corpus.
Modularity avoids both problems by comparing the edges inside communities with the number expected at
random. Each node moves to the neighbouring community with the largest gain; then each community is contracted
into one node of a smaller graph, and the process repeats. A final refinement pass runs on the original nodes.

Nodes move in parallel, so their moves can conflict. Each sweep therefore moves only a fraction of them, and
a sweep that lowers the modularity is rolled back and retried with half the fraction.
"""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, struct, when, xxhash64, zeroifnull

from citelake.functions.numbers import total
from citelake.operators.relational import sum_by, union_all
from citelake.scratch import StagedTable, stage

_INITIAL_MOVE_FRACTION = 0.7
_MAX_SWEEPS = 30
# Contracting is more productive than another sweep once the estimated gain is below this fraction of the gain so far.
_DIMINISHING_RETURNS_RATIO = 0.1


def find_communities(
    edges: DataFrame, resolution: float = 1.0, tolerance: float = 0.001
) -> tuple[DataFrame, float]:
    """Return each non-isolated ``node`` with its ``community`` (the smallest member id), and the modularity.

    ``edges`` has two node columns and is read twice. Direction and self-loops are ignored, and duplicate
    edges add weight. A higher ``resolution`` gives smaller communities. The search stops when the total
    estimated gain from further moves is below ``tolerance``.
    """
    if resolution <= 0 or tolerance <= 0:
        raise ValueError("resolution and tolerance must be positive")
    edges = edges.toDF("node", "other").filter("node != other")
    symmetric_edges = edges.union(edges.select("other", "node")).withColumn(
        "weight", lit(1)
    )
    staged_edges = StagedTable(
        sum_by(symmetric_edges, "node", "other"), "links", weight=total("weight")
    )
    weighted_edges = staged_edges.read(edges.sparkSession)
    optimizer = _ModularityOptimizer(
        staged_edges.totals["weight"] or 1, resolution, tolerance
    )
    members, modularity, _ = optimizer.move(
        weighted_edges, optimizer.descend(weighted_edges), thoroughly=True
    )
    labels = members.groupBy("community").agg(F.min("node").alias("name"))
    return (
        members.join(stage(labels, "names"), "community").select(
            "node", col("name").alias("community")
        ),
        modularity,
    )


class _ModularityOptimizer:
    """Louvain optimiser over symmetric ``edges`` (node, other, weight) and ``members`` (node, strength, community)."""

    def __init__(self, total_weight: int, resolution: float, tolerance: float):
        self._total = float(total_weight)
        self._resolution = resolution
        self._tolerance = tolerance
        self._sweeps = itertools.count()

    def descend(self, edges: DataFrame) -> DataFrame:
        """Assign communities by running local moves on this graph, then recursing on the contracted graph."""
        singletons = (
            edges.groupBy("node")
            .agg(F.sum("weight").alias("strength"))
            .withColumn("community", col("node"))
        )
        members, _, improvement = self.move(edges, stage(singletons, "members"))
        if improvement < self._tolerance:
            return members
        coarse_members = self.descend(
            stage(_contract_graph(edges, members), "links")
        ).select("node", "community")
        reassigned = members.join(
            coarse_members.toDF("community", "merged"), "community"
        )
        return stage(
            reassigned.select("node", "strength", col("merged").alias("community")),
            "members",
        )

    def move(
        self, edges: DataFrame, members: DataFrame, thoroughly: bool = False
    ) -> tuple[DataFrame, float, float]:
        """Run local-move sweeps until the estimated gain is small. Return the members, their modularity and its increase."""
        best = self._assess(edges, members)
        move_fraction = _INITIAL_MOVE_FRACTION
        initial_modularity = best.totals["modularity"]
        for _ in range(_MAX_SWEEPS):
            improvement = (
                0 if thoroughly else best.totals["modularity"] - initial_modularity
            )
            if best.totals["promised"] < max(
                self._tolerance, _DIMINISHING_RETURNS_RATIO * improvement
            ):
                break
            is_sampled = (
                pmod(xxhash64(lit(next(self._sweeps)), "node"), lit(2**32))
                < move_fraction * 2**32
            )
            community = (
                when(is_sampled, col("wanted"))
                .otherwise(col("community"))
                .alias("community")
            )
            trial = self._assess(
                edges,
                best.read(edges.sparkSession).select("node", "strength", community),
            )
            if round(trial.totals["modularity"] - best.totals["modularity"], 12) >= 0:
                best = trial
            else:
                move_fraction /= 2
        members = best.read(edges.sparkSession).select("node", "strength", "community")
        return (
            members,
            best.totals["modularity"],
            best.totals["modularity"] - initial_modularity,
        )

    def _assess(self, edges: DataFrame, members: DataFrame) -> StagedTable:
        """Find each node's best community (``wanted``) and compute the modularity in the same pass.

        A node's edge weights are pre-aggregated per community before the shuffle, so hubs don't cause skew.
        """
        neighbours = edges.join(
            members.select("node", "community").toDF("other", "candidate"), "other"
        )
        is_loop = col("node") == col("other")
        weights = when(~is_loop, col("weight")).alias("ties"), when(
            is_loop, col("weight")
        ).alias("loops")
        current_communities = members.select(
            "node", col("community").alias("candidate")
        )
        candidates = sum_by(
            union_all(
                [neighbours.select("node", "candidate", *weights), current_communities]
            ),
            "node",
            "candidate",
        )
        volumes = members.groupBy(col("community").alias("candidate")).agg(
            F.sum("strength").alias("volume")
        )

        # Score a community by the node's edge weight to its other members, minus the weight expected at random.
        is_current = col("candidate") == col("community")
        strength = col("strength") / self._total
        volume_without_node = col("volume") / self._total - when(
            is_current, strength
        ).otherwise(0)
        score = (
            zeroifnull("ties") / self._total
            - self._resolution * strength * volume_without_node
        )
        candidates_by_node = (
            candidates.join(volumes, "candidate")
            .join(members, "node")
            .groupBy("node", "strength", "community")
        )
        best_moves = candidates_by_node.agg(
            F.max(struct(score.alias("worth"), is_current, "candidate")).alias(
                "choice"
            ),
            F.max(when(is_current, score)).alias("own_worth"),
            total("loops").alias("loops"),
        )
        contribution = (
            col("own_worth")
            + col("loops") / self._total
            - self._resolution * strength**2
        )
        gain = 2 * (col("choice.worth") - col("own_worth"))
        scored = best_moves.withColumns(
            {"wanted": col("choice.candidate"), "part": contribution, "gain": gain}
        )
        result = scored.select(*members.columns, "wanted", "part", "gain")
        return StagedTable(
            result, "members", modularity=total("part"), promised=total("gain")
        )


def _contract_graph(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Aggregate node edges into edges between communities. Intra-community edges become self-loops."""
    for id_col in ("node", "other"):
        communities = members.select(col("node").alias(id_col), "community")
        edges = (
            edges.join(communities, id_col)
            .withColumn(id_col, col("community"))
            .drop("community")
        )
    return sum_by(edges, "node", "other")
