"""Partition a citation graph into bounded-size blocks so that each iteration shuffles only a few bytes per link."""

import threading
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    monotonically_increasing_id,
    shiftright,
    sort_array,
)

from citelake.functions.identifiers import pack_ids
from citelake.functions.propagation import MESSAGE_SCHEMA, GraphBlock, PageRank, Voting
from citelake.scratch import StagedTable

# monotonically_increasing_id() stores the row's index within its partition in these low bits, below the partition ID.
_ROW_BITS = 33


class NumberedGraph:
    """Citation graph with works mapped to contiguous node indices 0, 1, 2, ... in work ID order."""

    def __init__(self, works: DataFrame, citations: DataFrame):
        spark = works.sparkSession
        sorted_ids = (
            works.select("work_id")
            .repartitionByRange("work_id")
            .distinct()
            .sortWithinPartitions("work_id")
        )
        self._ids = StagedTable(
            sorted_ids.withColumn("place", monotonically_increasing_id()),
            "ids",
            compact=True,
        )
        partition_id = shiftright("place", _ROW_BITS).cast("int")
        row_counts = dict(self._ids.read(spark).groupBy(partition_id).count().collect())
        offsets = [
            0,
            *accumulate(
                row_counts.get(i, 0) for i in range(max(row_counts, default=0))
            ),
        ]
        self._node = (
            expr(f"array({str(offsets)[1:-1]})")[partition_id]
            + col("place") % (1 << _ROW_BITS)
        ).alias("node")
        self.vertex_count: int = sum(row_counts.values())

        nodes = pack_ids(self.vertices(spark), "work_id")
        edges = pack_ids(
            citations.select("citing_work_id", "cited_work_id"),
            "citing_work_id",
            "cited_work_id",
        )
        for side in ("citing", "cited"):
            edges = edges.join(nodes.toDF(f"{side}_work_id", side), f"{side}_work_id")
        self._edges = StagedTable(
            edges.select("citing", "cited"), "edges", compact=True, edges=F.count("*")
        )
        self.edge_count: int = self._edges.totals["edges"]

    def vertices(self, spark: SparkSession) -> DataFrame:
        """Return every ``work_id`` with its ``node`` index."""
        return self._ids.read(spark).select("work_id", self._node)

    def edges(self, spark: SparkSession) -> DataFrame:
        """Return the ``citing`` and ``cited`` node indices of every citation within the corpus."""
        return self._edges.read(spark)


class Blocks:
    """Both endpoints of every edge, partitioned into ``count`` blocks.

    See :class:`~citelake.functions.propagation.GraphBlock` for the layout.
    """

    def __init__(self, edges: DataFrame, count: int):
        self.spark, self.count = edges.sparkSession, count
        endpoints = edges.selectExpr(
            "stack(2, cited, citing, 1, citing, cited, 0) AS (own, other, is_cited)"
        )
        self._ends = endpoints.selectExpr(
            f"int(own % {count}) AS block",
            f"int(other % {count}) AS peer",
            f"shiftleft(other DIV {count}, 32) + shiftleft(own DIV {count}, 1) + is_cited AS link",
        )
        by_peer = self._ends.repartitionById(count, "block").groupBy("block", "peer")
        self.links = by_peer.agg(sort_array(collect_list("link")).alias("links"))
        self._lock, self._users = threading.Lock(), 0

    def largest(self) -> int:
        """Return the number of links in the largest block."""
        return self._ends.groupBy("block").count().agg(F.max("count")).first()[0] or 0

    @contextmanager
    def cached(self) -> Iterator[None]:
        """Cache the links, using a reference count to unpersist them when the last algorithm finishes."""
        with self._lock:
            self._users += 1
            if self._users == 1:
                self.links.persist()
        try:
            yield
        finally:
            with self._lock:
                self._users -= 1
                if not self._users:
                    self.links.unpersist()

    def first_messages(self, rule: PageRank | Voting) -> DataFrame:
        count = self.count

        def send_initial_messages(links: pa.Table) -> pa.Table:
            block = GraphBlock(links, count, rule.undirected)
            return block.send(rule.passed_on(block, rule.initial(block)))

        return self.links.groupBy("block").applyInArrow(
            send_initial_messages, MESSAGE_SCHEMA
        )

    def next_messages(self, rule: PageRank | Voting, messages: DataFrame) -> DataFrame:
        count = self.count

        def run_superstep(links: pa.Table, received: pa.Table) -> pa.Table:
            block = GraphBlock(links, count, rule.undirected)
            return block.send(
                rule.passed_on(block, rule.updated(block, block.receive(received)))
            )

        return self._delivered(messages).applyInArrow(run_superstep, MESSAGE_SCHEMA)

    def values(self, rule: PageRank | Voting, messages: DataFrame) -> DataFrame:
        """Apply the messages and return each ``node``'s ``value`` and ``in_degree``. Isolated nodes may be missing."""
        count = self.count

        def finalize(links: pa.Table, received: pa.Table) -> pa.Table:
            block = GraphBlock(links, count, rule.undirected)
            values = rule.updated(block, block.receive(received))
            return pa.table(
                {"node": block.nodes, "value": values, "in_degree": block.in_degrees()}
            )

        return self._delivered(messages).applyInArrow(
            finalize, f"node bigint, value {rule.value_type}, in_degree bigint"
        )

    def _delivered(self, messages: DataFrame):
        return self.links.groupBy("block").cogroup(
            messages.repartitionById(self.count, "block").groupBy("block")
        )
