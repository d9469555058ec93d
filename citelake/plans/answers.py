"""Query the tables published by the curation and analytics jobs, without recomputing metrics or models."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from citelake import scratch
from citelake.config import Folders, TopicSettings, WalkSettings
from citelake.operators import exploration, rankings, recommendation, similarity, topics
from citelake.operators.rankings import LinkHosts
from citelake.operators.relational import union_all
from citelake.session import run_in_parallel
from citelake.sources.tables import read_optional_table, read_table

log = logging.getLogger(__name__)

_WORK_DETAIL_COLUMNS = (
    "title",
    "year",
    "primary_field",
    "doi",
    "pagerank",
    "citation_count",
    "community_id",
)


class PublishedCorpus:
    """Query API for the published tables. Works without metrics default to PageRank 0, no citations and no community."""

    def __init__(self, spark: SparkSession, folders: Folders):
        self.spark, self.folders = spark, folders
        self.works = read_table(spark, folders.processed, "works")
        self.metrics = read_optional_table(spark, folders.analytics, "metrics")

    def rank_papers(self, requests: DataFrame, limit: int = 50) -> DataFrame:
        """Return the top papers for each request's ``field`` and year range, ordered by ``sort_by`` or PageRank."""

        def build_result() -> DataFrame:
            return rankings.requested_rankings(
                self.works, self.metrics, requests, limit
            ).select(
                "request_id",
                "work_id",
                "rank",
                "title",
                "year",
                "primary_field",
                "abstract",
                "source",
                "doi",
                "pagerank",
                "citation_count",
                "community_id",
            )

        return scratch.stage_result(self.spark, "rankings", build_result)

    def explore(self, requests: DataFrame) -> DataFrame:
        """Return the ``neighborhood`` and ``community`` views for each graph request, with one row per work.

        Requests for unknown works produce no rows. Their count is logged, and :meth:`unknown` lists them.
        """
        if unknown_count := self.unknown(requests).count():
            log.warning(
                "%d requests name a work that isn't in the corpus", unknown_count
            )

        def build_result() -> DataFrame:
            views = run_in_parallel(
                self.spark,
                lambda: exploration.build_neighborhood_views(
                    self.works, self.metrics, self._citations(), requests
                ),
                lambda: exploration.build_community_views(
                    self._members(), self._citations(), requests
                ),
            )
            return self.works.join(
                scratch.stage(union_all(views), "views"), "work_id"
            ).select(
                "request_id",
                "view",
                "work_id",
                "rank",
                "is_center",
                *_WORK_DETAIL_COLUMNS,
                "cites",
                "total_nodes",
                "total_edges",
                "truncated",
            )

        return scratch.stage_result(self.spark, "views", build_result)

    def unknown(self, requests: DataFrame) -> DataFrame:
        return requests.select("request_id", "work_id").join(
            self.works, "work_id", "left_anti"
        )

    def work(self, work_id: str, hosts: LinkHosts = LinkHosts()) -> DataFrame:
        """Return a work with its metrics and links, or an empty DataFrame if it is not found."""
        matched_work = rankings.with_metrics(
            self.works.filter(col("work_id") == work_id), self.metrics
        )
        return rankings.with_links(matched_work, hosts).select(
            "work_id", *_WORK_DETAIL_COLUMNS, "landing_url", "pdf_url"
        )

    def community(self, community_id: str, max_nodes: int = 100) -> DataFrame:
        """Return a community's most influential works and the citations among them."""
        members = self._members().filter(col("community_id") == community_id)
        subgraph = exploration.build_community_subgraphs(
            members, self._citations(), max_nodes
        )
        return self.works.join(subgraph, "work_id").select(
            "work_id",
            "rank",
            *_WORK_DETAIL_COLUMNS,
            "cites",
            "total_nodes",
            "total_edges",
        )

    def topic_catalog(self) -> DataFrame:
        return topics.topic_catalog(self._learned("topics"), self._assigned())

    def topic_pages(self, requests: DataFrame) -> DataFrame:
        """Return each topic request's status and page of papers. The topic tables only need IDs, labels and scores."""
        labels = self._learned("topics", "topic_id bigint, label string")
        scores = self._learned(
            "work_topics", "work_id string, topic_id bigint, topic_score double"
        )
        build_result = partial(topics.topic_pages, labels, scores, self.works, requests)
        return scratch.stage_result(self.spark, "topic-pages", build_result)

    def topic_papers(
        self, topic_id: int, page: int = 1, page_size: int = 20
    ) -> DataFrame:
        """Return a page of a topic's highest-scoring papers."""
        return topics.topic_papers(
            self.works,
            self._assigned().filter(col("topic_id") == topic_id),
            page,
            page_size,
        )

    def recommend(
        self,
        histories: DataFrame,
        limit: int = 20,
        settings: WalkSettings = WalkSettings(),
    ) -> DataFrame:
        """Recommend papers from reading histories, given as rows of ``request_id`` and ``work_id``."""
        build_result = partial(
            recommendation.recommend,
            self.works,
            self._citations(),
            histories,
            limit,
            settings,
        )
        return scratch.stage_result(self.spark, "recommendations", build_result)

    def similar(
        self,
        requests: DataFrame,
        limit: int = 20,
        settings: TopicSettings = TopicSettings(),
    ) -> DataFrame:
        """Return the papers whose abstracts are most similar to that of each request's ``work_id``."""
        build_result = partial(
            similarity.similar_papers, self.works, requests, limit, settings
        )
        return scratch.stage_result(self.spark, "similar-papers", build_result)

    def _assigned(self) -> DataFrame:
        return self._learned("work_topics").join(self.works, "work_id", "left_semi")

    def _members(self) -> DataFrame:
        """Return metrics for existing works only, as stale metrics may reference works removed by a later merge."""
        return self.metrics.join(self.works, "work_id", "left_semi")

    def _citations(self) -> DataFrame:
        return read_table(self.spark, self.folders.processed, "citations")

    def _learned(self, table_name: str, schema: str | None = None) -> DataFrame:
        return read_table(self.spark, self.folders.analytics, table_name, schema)
