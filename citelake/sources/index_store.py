"""A search index on shared storage that supports full rebuilds and per-document upserts."""

import math
from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from citelake import scratch
from citelake.functions.slots import POSITION_COL
from citelake.operators import indexing
from citelake.operators.indexing import (
    ALL_FIELDS,
    ENRICHMENT_COLUMNS,
    FIELD_BOOSTS,
    LOOKUP_KEYS,
    SearchIndex,
)
from citelake.operators.rankings import with_metrics
from citelake.operators.relational import (
    BloomKeyFilter,
    sum_by,
    union_all,
    filter_not_null,
)
from citelake.session import run_in_parallel, task_count
from citelake.sources import keyed
from citelake.sources.commits import Commit, CommitLog, Snapshot

_SCHEMAS = {
    "documents": """
        work_id string, source_id string, source string, title string, abstract string, fields array<string>,
        primary_field string, pub_date date, year int, doi string, venue_name string, pagerank double,
        citation_count bigint, community_id string, authors array<string>, sent_at timestamp, update_id bigint""",
    "postings": "field string, term string, work_id string, term_freq int, positions array<int>, field_length int",
    "terms": "field string, term string, doc_freq bigint, occurrences bigint",
    "spellings": "key bigint, term string",
    "fields": "field string, field_docs bigint, field_terms bigint",
    "changed": "work_id string",
    "metrics": "work_id string, pagerank double, citation_count bigint, community_id string",
}
_METRICS = ("pagerank", "citation_count", "community_id")

# Commit markers: a base commit's terms are stemmed, or a delta commit has updated metrics for every document.
_STEMMED_MARKER = "stemmed"
_NEW_METRICS_MARKER = "new-metrics"

_MIN_DOCUMENTS_PER_FOLDER = 1000
_MAX_DOCUMENTS_PER_FOLDER = 100_000

# Each postings file covers about one document shard, so that work ids repeat enough for dictionary encoding.
_MAX_DOCUMENTS_PER_SHARD = 512_000
_MIN_FOLDERS_PER_FULL_SHARD = 8
# Parquet decides on dictionary encoding from a file's first page. Postings from a small sample of documents
# are written first so that this page has repeated values.
_SAMPLE_DOCUMENTS = 50


class IndexStore:
    """Stores the index as a base commit plus deltas of changed documents, their postings and statistics.

    Updates look up the versions they replace by key, so their cost scales with the update size, not the index size.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.log = CommitLog(spark, folder)

    def exists(self) -> bool:
        return self.log.snapshot() is not None

    def open(self) -> SearchIndex:
        """Return a snapshot of the current index, unaffected by later commits."""
        snapshot = self._snapshot()
        return SearchIndex(
            partial(_read_merged_table, snapshot),
            snapshot.commits[0].is_marked(_STEMMED_MARKER),
        )

    def placed(self, rows: DataFrame, size: int) -> DataFrame:
        """Partition works or their details like a table of ``size`` documents, so joining them shuffles no text."""
        return keyed.placed(
            rows, expr(LOOKUP_KEYS["documents"]), _folder_count(self.spark, size)
        )

    def replace(
        self,
        documents: DataFrame,
        stemmed: bool,
        size: int | None = None,
        texts: DataFrame | None = None,
    ) -> None:
        """Build a new index from the output of :func:`~citelake.operators.indexing.build_search_documents`.

        Searches see the previous index, if any, until this one is committed. Pass the approximate
        number of documents as ``size`` to skip counting them. Pass the same works without enrichment
        as ``texts`` to build the postings in parallel with the documents' joins.
        """
        with self.log.commit(is_base=True) as commit:
            writer = _CommitWriter(commit, documents.count() if size is None else size)
            if texts is None:
                writer.postings(writer.table("documents", documents), stemmed)
            else:
                write_postings = partial(writer.postings, texts, stemmed)
                run_in_parallel(
                    self.spark,
                    lambda: writer.table("documents", documents),
                    write_postings,
                )
            if stemmed:
                commit.mark(_STEMMED_MARKER)

    def upsert(self, updates: DataFrame) -> int:
        """Upsert complete work records, versioned by ``sent_at`` and ``update_id``.

        Untitled versions, and those no newer than the stored one, are ignored, so late and duplicate
        updates are harmless. A document keeps its metrics and authors, which updates don't include.
        Returns the number of documents that changed.
        """
        index = self.open()
        with scratch.scope(self.spark):
            latest = scratch.StagedTable(
                indexing.get_latest_updates(indexing.filter_titled_works(updates)),
                "updates",
            ).read(self.spark)
            newer = _filter_newer_versions(latest, index.look_up("documents", latest))
            staged = scratch.StagedTable(newer, "changes", rows=count("*"))
            changes = staged.read(self.spark)
            num_changed = staged.totals["rows"]
            if num_changed:
                enriched = changes.withColumns(
                    {name: col("before")[name] for name in ENRICHMENT_COLUMNS}
                )
                with self.log.commit() as commit:
                    writer = _CommitWriter(commit, num_changed)
                    run_in_parallel(
                        self.spark,
                        lambda: writer.table(
                            "documents", indexing.build_search_documents(enriched)
                        ),
                        lambda: writer.changes(
                            changes.select("work_id", "before.*"),
                            changes,
                            index.stemmed,
                        ),
                    )
        self._fold(self._snapshot().due_for_folding())
        return num_changed

    def synchronize(
        self,
        works: DataFrame,
        size: int | None = None,
        details: Sequence[DataFrame] = (),
    ) -> int:
        """Produce the same index as :meth:`replace`, but write and analyse only new, changed or deleted documents.

        Returns the number of such documents. Metrics change for nearly all documents, so they go into a narrow table.
        ``works`` may be fully enriched documents. Passing ``details`` separately avoids shuffling unchanged text.
        """
        current = self._snapshot().current(
            "documents", _SCHEMAS["documents"], "work_id", "changed"
        )
        texts = indexing.filter_titled_works(works)
        with scratch.scope(self.spark), self.log.commit() as commit:
            flag_counts = {
                flag: count_if(flag)
                for flag in ("remains", "differs", "enters", "leaves")
            }
            staged = scratch.StagedTable(
                _diff_documents(current, texts, details),
                "changes",
                compact=True,
                **flag_counts,
            )
            diff = staged.read(self.spark)
            num_changed = staged.totals["differs"]
            metrics = diff.filter("remains").select("work_id", *_METRICS)
            writer = _CommitWriter(commit, num_changed)
            metrics_writer = _CommitWriter(commit, size or staged.totals["remains"])

            def apply_bloom_filter(rows: DataFrame, flag: str) -> DataFrame:
                return BloomKeyFilter(
                    diff.filter(flag).select("work_id"), staged.totals[flag]
                ).thin(rows, "work_id")

            def stage_old_versions() -> DataFrame:
                old_versions = apply_bloom_filter(current, "leaves").join(
                    diff.filter("leaves"), "work_id", "left_semi"
                )
                return scratch.stage(
                    old_versions.select("work_id", *FIELD_BOOSTS),
                    "replaced",
                    compact=True,
                )

            def write_new_versions() -> DataFrame:
                candidates = self.placed(
                    apply_bloom_filter(texts.drop(*ENRICHMENT_COLUMNS), "enters"),
                    num_changed,
                )
                enrichment = self.placed(
                    diff.filter("enters").select("work_id", *ENRICHMENT_COLUMNS),
                    num_changed,
                )
                documents = candidates.join(
                    enrichment.dropDuplicates([POSITION_COL, "work_id"]),
                    [POSITION_COL, "work_id"],
                )
                return writer.table(
                    "documents", indexing.build_search_documents(documents)
                )

            before, after, _ = run_in_parallel(
                self.spark,
                stage_old_versions,
                write_new_versions,
                lambda: metrics_writer.table("metrics", metrics),
            )
            commit.mark(_NEW_METRICS_MARKER)
            writer.changes(before, after, self.open().stemmed)
        self._fold(self._snapshot().due_for_folding())
        return num_changed

    def compact(self) -> None:
        """Merge all deltas into a new base commit without re-analysing any text."""
        self._fold(self._snapshot())

    def _fold(self, snapshot: Snapshot | None) -> None:
        if snapshot is None:
            return
        with self.log.commit(folding=snapshot) as commit:
            writer = _CommitWriter(
                commit, _read_merged_table(snapshot, "documents").count()
            )
            marker = _STEMMED_MARKER if commit.is_base else _NEW_METRICS_MARKER
            has_marker = any(
                source_commit.is_marked(marker) for source_commit in snapshot.commits
            )
            delta_tables = (
                []
                if commit.is_base
                else ["changed", "metrics"] if has_marker else ["changed"]
            )
            tables = ["documents", "postings", "fields", *delta_tables]
            writes = (
                partial(writer.table, table, _read_merged_table(snapshot, table))
                for table in tables
            )
            run_in_parallel(
                self.spark,
                *writes,
                lambda: writer.terms(_read_merged_table(snapshot, "terms")),
            )
            if has_marker:
                commit.mark(marker)

    def _snapshot(self) -> Snapshot:
        snapshot = self.log.snapshot()
        if snapshot is None:
            raise FileNotFoundError(f"no search index in {self.log.root}")
        return snapshot


class _CommitWriter:
    """Writes a commit's tables, with partition counts sized for the given number of documents."""

    def __init__(self, commit: Commit, documents: int):
        self.commit, self.documents = commit, documents
        self.folders = _folder_count(commit.spark, documents)

    def table(self, name: str, rows: DataFrame) -> DataFrame:
        return self.commit.write(
            name,
            rows,
            expr(LOOKUP_KEYS[name]) if name in LOOKUP_KEYS else None,
            self.folders,
        )

    def changes(self, before: DataFrame, after: DataFrame, stemmed: bool) -> None:
        """Replace the postings of the ``before`` documents with those of the ``after`` documents."""
        removed_postings = indexing.build_postings(before, stemmed, ALL_FIELDS)
        changed_ids = before.select("work_id").distinct()
        write_postings = partial(self.postings, after, stemmed, removed_postings)
        run_in_parallel(
            self.commit.spark,
            lambda: self.table("changed", changed_ids),
            write_postings,
        )

    def postings(
        self, texts: DataFrame, stemmed: bool, removed_postings: DataFrame | None = None
    ) -> None:
        """Write the postings for ``texts`` and their statistics, net of any ``removed_postings``."""
        num_shards = max(1, math.ceil(self.documents / _MAX_DOCUMENTS_PER_SHARD))
        max_docs_per_task = _MAX_DOCUMENTS_PER_SHARD // _MIN_FOLDERS_PER_FULL_SHARD
        num_tasks = task_count(
            self.commit.spark,
            self.documents,
            _MIN_DOCUMENTS_PER_FOLDER,
            max_docs_per_task,
        )
        num_folders = math.ceil(num_tasks / num_shards)
        posting_lists = indexing.build_posting_lists(
            texts, stemmed, num_shards, num_folders, _SAMPLE_DOCUMENTS
        )
        stored = self.commit.write(
            "postings",
            posting_lists,
            expr(LOOKUP_KEYS["postings"]),
            num_folders,
            "members",
        )

        net_stats = indexing.compute_term_statistics(stored, with_lengths=True)
        if removed_postings is not None:
            removed_stats = indexing.compute_term_statistics(
                removed_postings, with_lengths=True
            )
            negated_stats = removed_stats.withColumns(
                {name: -col(name) for name in ("doc_freq", "occurrences")}
            )
            net_stats = sum_by(
                union_all([net_stats, negated_stats]), "field", "term", "field_length"
            )

        with scratch.scope(self.commit.spark):
            term_counts = scratch.stage(net_stats, "term-counts")
            run_in_parallel(
                self.commit.spark,
                lambda: self.terms(
                    filter_not_null(term_counts, "term").drop("field_length")
                ),
                lambda: self.table(
                    "fields", indexing.compute_field_statistics(term_counts)
                ),
            )

    def terms(self, terms: DataFrame) -> None:
        """Write term statistics, and spelling keys only for terms with positive ``doc_freq``, as all new terms have."""
        added_terms = (
            self.table("terms", terms).filter("doc_freq > 0").select("field", "term")
        )
        self.table("spellings", indexing.spelling_keys(added_terms))


def _folder_count(spark: SparkSession, documents: int) -> int:
    return task_count(
        spark, documents, _MIN_DOCUMENTS_PER_FOLDER, _MAX_DOCUMENTS_PER_FOLDER
    )


def _read_merged_table(
    snapshot: Snapshot, table: str, wanted: DataFrame | None = None
) -> DataFrame:
    """Read a table, merging the changes from all of the snapshot's commits."""
    if table == "metrics":
        return (
            Snapshot(_metric_commits(snapshot)[-1:])
            .rows(table, _SCHEMAS[table], wanted)
            .drop("_commit")
        )
    if table in ("documents", "postings"):
        rows = snapshot.current(table, _SCHEMAS[table], "work_id", "changed", wanted)
        if table == "documents" and _metric_commits(snapshot):
            return with_metrics(
                rows.drop(*_METRICS), _read_merged_table(snapshot, "metrics", wanted)
            ).select(*rows.columns)
        return rows
    rows = snapshot.rows(table, _SCHEMAS[table], wanted).drop("_commit")
    if table in ("terms", "fields") and len(snapshot.commits) > 1:
        *key_cols, doc_count_col, occurrences_col = rows.columns
        return sum_by(rows, *key_cols).filter(
            (col(doc_count_col) != 0) | (col(occurrences_col) != 0)
        )
    return rows


def _metric_commits(snapshot: Snapshot) -> tuple[Commit, ...]:
    return tuple(
        commit
        for commit in snapshot.commits
        if not commit.is_base and commit.is_marked(_NEW_METRICS_MARKER)
    )


def _filter_newer_versions(updates: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the updates that are new or supersede their stored document, which is attached as ``before``."""
    before = struct(*FIELD_BOOSTS, *ENRICHMENT_COLUMNS, "sent_at", "update_id").alias(
        "before"
    )
    stored = documents.join(updates, "work_id", "left_semi").select("work_id", before)
    is_newer = struct("sent_at", "update_id") > struct(
        "before.sent_at", "before.update_id"
    )
    return updates.join(stored, "work_id", "left").filter(
        col("before.update_id").isNull() | is_newer
    )


def _diff_documents(
    current: DataFrame, works: DataFrame, details: Sequence[DataFrame]
) -> DataFrame:
    """Compare the stored documents with ``works``, returning the new metrics and change flags for each work id.

    ``remains`` means the id is in ``works``, and ``differs`` that the document is new, changed or deleted. If it
    differs, ``leaves`` flags a stored version to delete and ``enters`` a new version to insert; both may be set.
    ``authors`` is only populated for documents that differ.
    """
    unique_digest = when(F.min("digest") == F.max("digest"), F.min("digest")).otherwise(
        lit(b"")
    )
    stored_digests = (
        _summarize_documents(current)
        .groupBy("work_id")
        .agg(unique_digest.alias("stored"))
    )
    differs = ~col("stored").eqNullSafe(col("digest"))
    return stored_digests.join(
        _summarize_documents(works, *details), "work_id", "full"
    ).select(
        "work_id",
        *_METRICS,
        when(differs, col("authors")).alias("authors"),
        isnotnull("digest").alias("remains"),
        differs.alias("differs"),
        (differs & isnotnull("digest")).alias("enters"),
        (differs & isnotnull("stored")).alias("leaves"),
    )


def _summarize_documents(works: DataFrame, *details: DataFrame) -> DataFrame:
    """Hash each document, except its metrics, into a ``digest`` so that change detection shuffles no text."""
    columns = [
        name
        for name in StructType.fromDDL(_SCHEMAS["documents"]).names
        if name in works.columns
    ]
    content_digest = _digest(
        *(name for name in columns if name not in ENRICHMENT_COLUMNS)
    )
    digests = works.select(
        "work_id",
        content_digest.alias("digest"),
        *(name for name in columns if name in ENRICHMENT_COLUMNS),
    )
    return indexing.enrich_works(digests, *details).withColumn(
        "digest", _digest("digest", "authors")
    )


def _digest(*names: str) -> Column:
    return unhex(substring(sha2(to_json(struct(*names)), 256), 1, 32))
