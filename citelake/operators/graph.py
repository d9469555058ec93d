"""The citation graph and the metrics that take iteration: PageRank and communities."""

import math
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from contextvars import copy_context
from dataclasses import dataclass
from functools import partial, wraps

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_and,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from citelake.config import GraphSettings
from citelake.functions.identifiers import hash_to_long, is_short_hash, long_to_hash
from citelake.functions.propagation import PageRank, Voting
from citelake.operators.graph_blocks import Blocks, NumberedGraph
from citelake.operators.modularity import find_communities
from citelake.scratch import StagedTable, checkpoint, stage
from citelake.session import (
    CODEGEN_CACHE_SETTINGS,
    run_in_parallel,
    task_count,
    clone_session,
)

# Longer chains cost more to plan, and to redo after a lost executor, than a checkpoint costs.
_ITERATIONS_PER_CHECKPOINT = 5

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Partitioning:
    """How much of the graph a task gets. It holds its vertices in memory, and its edges too if they are a block."""

    min_edges_per_task: int = 10_000
    max_edges_per_task: int = 16_000_000
    max_vertices_per_task: int = 2_000_000
    links_per_block: int = 2_000_000


def filter_corpus_edges(works: DataFrame, citations: DataFrame) -> DataFrame:
    """The citations whose two ends are both works of the corpus, self-citations included."""
    edges = citations
    for end in ("cited_work_id", "citing_work_id"):
        edges = edges.join(works.select(col("work_id").alias(end)), end, "left_semi")
    return edges.select("citing_work_id", "cited_work_id")


def build_dated_graph(
    works: DataFrame, citations: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Vertices with title and year, unlinked works included, and edges with the years of their ends."""
    edges = citations
    for end in ("cited", "citing"):
        years = works.select(
            col("work_id").alias(f"{end}_work_id"), col("year").alias(f"{end}_year")
        )
        edges = edges.join(years, f"{end}_work_id")
    return (
        works.select("work_id", "title", "year"),
        edges.select("citing_work_id", "cited_work_id", "citing_year", "cited_year"),
    )


def count_citations(works: DataFrame, citations: DataFrame) -> DataFrame:
    """How often each work is cited from within the corpus; 0 for an uncited one.

    Counting comes before the join on the cited end, so a much-cited work is a single row there.
    """
    ids = works.select("work_id")
    from_corpus = citations.join(
        ids.toDF("citing_work_id"), "citing_work_id", "left_semi"
    )
    counts = from_corpus.groupBy(col("cited_work_id").alias("work_id")).agg(
        F.count("*").alias("citation_count")
    )
    return ids.join(counts, "work_id", "left").fillna({"citation_count": 0})


def _once(compute: Callable) -> property:
    """A graph's property that is computed at its first use, in the scratch scope where the graph was made."""

    @wraps(compute)
    def get(graph: "CitationGraph"):
        with graph._lock:
            if compute.__name__ not in graph._computed:
                graph._computed[compute.__name__] = graph._context.copy().run(
                    compute, graph
                )
            return graph._computed[compute.__name__]

    return property(get)


class CitationGraph:
    """The corpus's edges and degrees, computed once, when first needed, and shared by the algorithms.

    ``edges`` has ``citing_work_id`` and ``cited_work_id``. ``vertices`` has every ``work_id`` with
    its ``citation_count`` and ``out_degree``. ``pack`` gives a column of ids the form to iterate on,
    which sorts alike, and ``unpack`` undoes that.

    A fixed number of iterations runs on blocks. Converging, and a hub that is too large for a block, take joins
    with a row per message, which move several times the bytes.
    """

    def __init__(
        self,
        works: DataFrame,
        citations: DataFrame,
        partitioning: Partitioning = Partitioning(),
    ):
        self.spark = works.sparkSession
        self._works = works
        self._citations = citations
        self._partitioning = partitioning
        self._lock = threading.RLock()
        self._context = copy_context()
        self._computed = {}

    @_once
    def edges(self) -> DataFrame:
        return self._edges.read(self.spark)

    @_once
    def vertices(self) -> DataFrame:
        return self._vertices.read(self.spark)

    @property
    def vertex_count(self) -> int:
        return (
            self._numbered.vertex_count
            if "_numbered" in self._computed
            else self._vertices.totals["vertices"]
        )

    @property
    def edge_count(self) -> int:
        return (
            self._numbered.edge_count
            if "_numbered" in self._computed
            else self._vertices.totals["edges"] or 0
        )

    @property
    def max_degree(self) -> int:
        return self._vertices.totals["max_degree"] or 0

    def pack(self, ids: str) -> Column:
        # Iterating on numbers is up to twice as fast as on text. Ids that aren't all hashes stay text.
        return hash_to_long(ids) if self._vertices.totals["all_hashes"] else col(ids)

    def unpack(self, ids: str) -> Column:
        return long_to_hash(ids) if self._vertices.totals["all_hashes"] else col(ids)

    def metrics(self, settings: GraphSettings = GraphSettings()) -> DataFrame:
        """``pagerank``, ``community_id`` and ``citation_count`` of every work."""

        def grouped() -> DataFrame:
            if settings.community_resolution is None:
                return self.communities(settings.community_iterations)
            return self.modular_communities(settings.community_resolution)

        def ranked() -> DataFrame:
            return self.influence(
                settings.pagerank_iterations,
                settings.reset_probability,
                settings.pagerank_tolerance,
            )

        share_blocks = (
            settings.community_resolution is None
            and settings.pagerank_tolerance is None
            and self._blocks
        )
        with self._blocks.cached() if share_blocks else nullcontext():
            influence, communities = run_in_parallel(self.spark, ranked, grouped)
        return influence.join(communities, "work_id").select(
            "work_id", "pagerank", "community_id", "citation_count"
        )

    def influence(
        self, iterations: int = 20, reset: float = 0.15, tolerance: float | None = None
    ) -> DataFrame:
        """``pagerank`` and ``citation_count`` of every work.

        Values start at 1 and become ``reset + (1 - reset) * sum(citer's value / citer's out-degree)``.
        A work that cites nothing passes nothing on; a single rescaling to mean 1 makes up for that
        at the end. With a ``tolerance``, iteration goes on until every value is provably within that
        fraction of the fixed point, however many iterations it takes.
        """
        if (
            iterations < 1
            or not 0 < reset < 1
            or not (tolerance is None or 0 < tolerance <= 0.1)
        ):
            raise ValueError(
                "PageRank needs iterations >= 1, 0 < reset < 1 and 0 < tolerance <= 0.1"
            )
        if tolerance is None and self._blocks:
            ranks = self._ranks_by_blocks(iterations, reset)
        else:
            ranks = self._ranks_by_joins(iterations, reset, tolerance)
        pagerank = (
            col("value") / (ranks.totals["mean"] or 1.0)
            if self.edge_count
            else lit(1.0)
        )
        return ranks.read(self.spark).select(
            "work_id", pagerank.alias("pagerank"), "citation_count"
        )

    def communities(self, iterations: int = 10) -> DataFrame:
        """The ``community_id`` of every work, by synchronous label propagation.

        Labels start as work ids. In each iteration a work takes its neighbours' commonest label, the
        lowest on a tie, where each edge votes in both directions. Labels need not settle (a lone
        pair swaps for ever), so the number of iterations is fixed.
        """
        if iterations < 1:
            raise ValueError("label propagation needs at least one iteration")
        return (
            self._labels_by_blocks(iterations)
            if self._blocks
            else self._labels_by_joins(iterations)
        )

    def modular_communities(self, resolution: float = 1.0) -> DataFrame:
        """The ``community_id`` of every work under a grouping of high ``modularity``, which each row also has.

        A community is named after its smallest work id, and a work without links is its own.
        """
        members, modularity = find_communities(
            self.edges.select(*map(self.pack, self.edges.columns)), resolution
        )
        named = members.select(
            self.unpack("node").alias("work_id"),
            self.unpack("community").alias("community_id"),
        )
        grouped = self.vertices.select("work_id").join(named, "work_id", "left")
        community_id = coalesce("community_id", "work_id")
        return grouped.withColumns(
            {"community_id": community_id, "modularity": lit(modularity)}
        )

    @_once
    def _edges(self) -> StagedTable:
        return StagedTable(filter_corpus_edges(self._works, self._citations), "edges")

    @_once
    def _vertices(self) -> StagedTable:
        return StagedTable(
            _compute_degrees(self._works, self.edges),
            "vertices",
            vertices=F.count("*"),
            edges=F.sum("citation_count"),
            max_out_degree=F.max("out_degree"),
            max_degree=F.max(col("citation_count") + col("out_degree")),
            all_hashes=bool_and(is_short_hash("work_id")),
        )

    @_once
    def _numbered(self) -> NumberedGraph:
        return NumberedGraph(self._works, self._citations)

    @_once
    def _blocks(self) -> Blocks | None:
        """None if hubs would give some block over twice its due of links."""
        sizes, graph = self._partitioning, self._numbered
        links = 2 * graph.edge_count
        due = min(sizes.links_per_block, sizes.max_edges_per_task)
        count = task_count(self.spark, links, sizes.min_edges_per_task, due)
        count = max(count, math.ceil(graph.vertex_count / sizes.max_vertices_per_task))
        blocks = Blocks(
            graph.edges(clone_session(self.spark, get_iteration_conf(count))), count
        )
        return blocks if links <= 2 * due or blocks.largest() <= 2 * due else None

    def _propagated(self, rule: PageRank | Voting, iterations: int) -> DataFrame:
        """Every work with its ``value`` and ``in_degree``, which may be null if it has no links."""
        blocks = self._blocks
        messages = _iterate(
            blocks.first_messages(rule),
            partial(blocks.next_messages, rule),
            iterations - 1,
        )
        return self._numbered.vertices(blocks.spark).join(
            blocks.values(rule, messages), "node", "left"
        )

    def _ranks_by_blocks(self, iterations: int, reset: float) -> StagedTable:
        with self._blocks.cached():
            values = self._propagated(PageRank(reset), iterations).fillna(
                {"value": reset, "in_degree": 0}
            )
            values = values.select(
                "work_id", "value", col("in_degree").alias("citation_count")
            )
            return StagedTable(values, "ranks", compact=True, mean=avg("value"))

    def _labels_by_blocks(self, iterations: int) -> DataFrame:
        with self._blocks.cached():
            values = self._propagated(Voting(self.vertex_count), iterations)
            labels = values.select("work_id", coalesce("value", "node").alias("label"))
            labels = StagedTable(labels, "labels", compact=True).read(self.spark)
        names = self._numbered.vertices(self.spark).toDF("community_id", "label")
        return stage(
            labels.join(names, "label").drop("label"), "communities", compact=True
        )

    def _ranks_by_joins(
        self, iterations: int, reset: float, tolerance: float | None
    ) -> StagedTable:
        value = reset + (1 - reset) * coalesce("inflow", lit(0.0))
        receiver = col("target").alias("work_id")
        passed_on = F.sum(value / col("out_degree")).alias("inflow")
        with self._links(undirected=False) as links:

            def step(inflows: DataFrame) -> DataFrame:
                return links.carrying(inflows).groupBy(receiver).agg(passed_on)

            inflows = links.rows.groupBy(receiver).agg(
                F.sum(1 / col("out_degree")).alias("inflow")
            )
            if tolerance is None:
                inflows = _iterate(inflows, step, iterations - 1)
            else:
                inflows = self._converge(inflows, step, value, reset, tolerance)
            values = links.vertices.join(inflows, "work_id", "left").select(
                self.unpack("work_id").alias("work_id"),
                value.alias("value"),
                "citation_count",
            )
            return StagedTable(values, "ranks", mean=avg("value"))

    def _labels_by_joins(self, iterations: int) -> DataFrame:
        receiver = col("target").alias("work_id")
        tally = (-F.count("*")).alias("against")
        winner = F.min(struct("against", "label"))["label"].alias("label")
        with self._links(undirected=True) as links:

            def step(labels: DataFrame) -> DataFrame:
                votes = links.carrying(labels)
                if links.hubs is None:
                    # No work gets too many votes for one task, so one shuffle serves both aggregations.
                    votes = votes.repartition("target")
                return (
                    votes.groupBy("target", "label")
                    .agg(tally)
                    .groupBy(receiver)
                    .agg(winner)
                )

            labels = _iterate(
                links.vertices.select("work_id", col("work_id").alias("label")),
                step,
                iterations,
            )
            members = links.vertices.join(labels, "work_id", "left").select(
                "work_id", coalesce("label", "work_id").alias("community_id")
            )
            result = StagedTable(
                members.withColumns(
                    {name: self.unpack(name) for name in members.columns}
                ),
                "labels",
            )
        return result.read(self.spark)

    def _converge(
        self,
        inflows: DataFrame,
        step: Step,
        value: Column,
        reset: float,
        tolerance: float,
    ) -> DataFrame:
        """Iterate until the last changes are too small to hide an error of ``tolerance``.

        The remaining error is the latest change carried along all citation chains. A change of
        ``e * reset`` everywhere grows to at most ``e`` of each value. So does one of ``e / reach``
        of each value, where ``reach`` bounds the mean length of the chains that feed a work.
        Rescaling can double their sum, so ``e`` is a fifth of the tolerance. The total error also
        shrinks by ``1 - reset`` per iteration, which tells how many are enough for any graph.
        """
        size = max(self.vertex_count, 1)
        decay = -math.log(1 - reset)
        reach = math.log(size) / decay + 2 / reset
        always_enough = math.log(5 * size / (reset * tolerance)) / decay
        current = checkpoint(inflows)
        for _ in range(math.ceil(always_enough / _ITERATIONS_PER_CHECKPOINT)):
            before = current.select("work_id", value.alias("before"))
            current = checkpoint(_iterate(current, step, _ITERATIONS_PER_CHECKPOINT))
            change = F.abs(value - col("before")) / (reset + value / reach)
            if (
                current.join(before, "work_id").agg(F.max(change)).first()[0] or 0
            ) <= tolerance / 5:
                break
        return current

    @contextmanager
    def _links(self, undirected: bool) -> Iterator["_Links"]:
        """The edges, partitioned and cached for as long as an algorithm iterates over them."""
        sizes = self._partitioning
        count = self.edge_count * (2 if undirected else 1)
        tasks = task_count(
            self.spark, count, sizes.min_edges_per_task, sizes.max_edges_per_task
        )
        tasks = max(tasks, math.ceil(self.vertex_count / sizes.max_vertices_per_task))
        session = clone_session(self.spark, get_iteration_conf(tasks))
        edges = (
            self._edges.read(session)
            .select(*map(self.pack, self.edges.columns))
            .toDF("work_id", "target")
        )
        vertices = self._vertices.read(session).withColumn(
            "work_id", self.pack("work_id")
        )

        # A hub has over a quarter of a task's edges, so there are at most four per task to broadcast.
        slice_size = max(sizes.min_edges_per_task, math.ceil(count / (4 * tasks)))
        hubs = None
        if (
            self._vertices.totals["max_degree" if undirected else "max_out_degree"] or 0
        ) > slice_size:
            degree = col("out_degree") + (col("citation_count") if undirected else 0)
            slices = ceil(degree / slice_size).alias("slices")
            hubs = checkpoint(
                vertices.filter(degree > slice_size).select("work_id", slices)
            )

        if undirected:
            links = _Links(
                edges.union(edges.select("target", "work_id")), vertices, hubs
            )
        else:
            links = _Links(
                edges,
                vertices,
                hubs,
                fixed_state=vertices.select("work_id", "out_degree"),
            )
        links.rows.persist()
        try:
            yield links
        finally:
            links.rows.unpersist()


class _Links:
    """Edges from ``work_id`` to ``target``, partitioned once so that only messages move afterwards.

    The edges of a hub are salted into slices that land in different tasks, and the hub's state is
    copied to each slice. State that no iteration changes is attached to the edges once.
    """

    def __init__(
        self,
        edges: DataFrame,
        vertices: DataFrame,
        hubs: DataFrame | None,
        fixed_state: DataFrame | None = None,
    ):
        self.vertices, self.hubs = vertices, hubs
        self._keys = ["work_id"] if hubs is None else ["work_id", "slice"]
        self.rows = self._sliced(edges, pmod(xxhash64("target"), "slices")).repartition(
            *self._keys
        )
        if fixed_state is not None:
            self.rows = self.carrying(fixed_state)

    def carrying(self, state: DataFrame) -> DataFrame:
        """Every edge with the state of the work that it leaves; null for a work without state."""
        copies = self._sliced(state, explode(sequence(lit(0), col("slices") - 1)))
        return self.rows.join(copies.hint("shuffle_hash"), self._keys, "left")

    def _sliced(self, rows: DataFrame, slice_no: Column) -> DataFrame:
        if self.hubs is None:
            return rows
        counted = rows.join(broadcast(self.hubs), "work_id", "left").fillna(
            {"slices": 1}
        )
        return counted.withColumn("slice", slice_no).drop("slices")


def get_iteration_conf(tasks: int) -> dict[str, str]:
    """Every iteration has the same plan, with known sizes and its skew already handled.

    Planning it anew at run time would only cost time and lose the shared partitioning.
    """
    return {
        **CODEGEN_CACHE_SETTINGS,
        "spark.sql.shuffle.partitions": str(tasks),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.requireAllClusterKeysForCoPartition": "true",
        "spark.sql.constraintPropagation.enabled": "false",
    }


def _iterate(state: DataFrame, step: Step, times: int) -> DataFrame:
    for done in range(1, times + 1):
        state = step(state)
        if done % _ITERATIONS_PER_CHECKPOINT == 0 and done < times:
            state = checkpoint(state)
    return state


def _compute_degrees(works: DataFrame, edges: DataFrame) -> DataFrame:
    ends = edges.selectExpr(
        "stack(2, cited_work_id, 1, 0, citing_work_id, 0, 1) AS (work_id, cited, citing)"
    )
    return (
        ends.union(works.select("work_id", lit(0), lit(0)))
        .groupBy("work_id")
        .agg(
            F.sum("cited").alias("citation_count"), F.sum("citing").alias("out_degree")
        )
    )
