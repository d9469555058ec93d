"""Build a positional inverted index stored as plain tables."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat,
    count,
    desc,
    explode,
    expr,
    least,
    left,
    length,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from citelake.functions.arrays import collect_sorted
from citelake.functions.bundles import serialize_postings, deserialize_postings
from citelake.functions.identifiers import pack_ids, unpack_ids
from citelake.functions.inversion import (
    InvertedIndex,
    build_analyzer,
    build_inverted_index,
    portions,
)
from citelake.functions.slots import (
    IS_SAMPLE_COL,
    POSITION_COL,
    collect_distinct_slots,
    hash_slots_numpy,
    slots_per_folder,
)
from citelake.functions.spelling import explode_term_keys
from citelake.functions.wordlists import SEARCH_STOP_WORDS
from citelake.operators.relational import (
    first_per_group,
    sum_by,
    top_k_per_group,
    filter_not_null,
)
from citelake.scratch import StagedTable, stage
from citelake.sources.tables import repartition_small_scan

# Searchable fields and their relevance boosts.
FIELD_BOOSTS = {"title": 3.0, "primary_field": 2.0, "abstract": 1.0}

# Source column for each field. Prefixes can't be stemmed, so autocomplete uses separate fields.
SEARCH_FIELDS = {field: field for field in FIELD_BOOSTS}
SUGGESTION_FIELDS = {"title_words": "title", "subject_words": "primary_field"}
ALL_FIELDS = SEARCH_FIELDS | SUGGESTION_FIELDS

# Full-text fields have stop words removed and may be stemmed for search. Subject names skip both steps.
_STEMMED_FIELDS = ("title", "abstract")
_FULL_TEXT_FIELDS = (*_STEMMED_FIELDS, "title_words")

# Maximum prefix length, in characters, for autocomplete lookups.
PREFIX_WIDTH = 8

# SQL expression for each table's lookup key.
LOOKUP_KEYS = {
    "documents": "work_id",
    "postings": "field || ':' || term",
    "terms": "field || ':' || term",
    "spellings": "key",
}

CONTENT_COLUMNS = (
    "work_id",
    "source_id",
    "source",
    "title",
    "abstract",
    "fields",
    "primary_field",
    "pub_date",
    "year",
    "doi",
    "venue_name",
)
ENRICHMENT_COLUMNS = ("pagerank", "citation_count", "community_id", "authors")

Batches = Iterable[pa.RecordBatch]


@dataclass(frozen=True)
class SearchIndex:
    """Read access to the tables of a search index.

    ``documents``: see :func:`build_search_documents`.
    ``postings``: field, term, work_id, term_freq, positions, field_length.
    ``terms``: field, term, doc_freq, occurrences.
    ``fields``: field, field_docs (documents with at least one term in the field), field_terms (total term count).
    ``spellings``: key, term. May contain duplicates and stale terms that are no longer in any document. An
    immutable index may also include term statistics.

    ``read(table, keys)`` returns a table. If keys are given, rows with other keys may be pruned.
    """

    read: Callable[[str, DataFrame | None], DataFrame]
    stemmed: bool

    @property
    def documents(self) -> DataFrame:
        return self.read("documents", None)

    @property
    def postings(self) -> DataFrame:
        return _filter_search_fields(self.read("postings", None))

    @property
    def terms(self) -> DataFrame:
        return _filter_search_fields(self.read("terms", None))

    @property
    def fields(self) -> DataFrame:
        return _filter_search_fields(self.read("fields", None))

    def dictionary(self) -> DataFrame:
        """Return the statistics of every searchable term, joined with its field's statistics."""
        return with_field_statistics(self.terms, self.fields)

    def look_up(self, table: str, wanted: DataFrame) -> DataFrame:
        """Return all rows of ``table`` matching ``wanted`` on ``LOOKUP_KEYS``, possibly with a few false positives."""
        return self.read(table, wanted.selectExpr(LOOKUP_KEYS[table]))


def filter_titled_works(works: DataFrame) -> DataFrame:
    """Return works that have a title and can therefore be shown as search results."""
    return works.filter(col("title").isNotNull())


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the latest update for each work, regardless of out-of-order or duplicate delivery."""
    return first_per_group(updates, ["work_id"], [desc("sent_at"), desc("update_id")])


def collect_author_names(
    work_authors: DataFrame, authors: DataFrame, first: int | None = None
) -> DataFrame:
    """Collect the names of each work's known ``authors`` in byline order, optionally limited to the ``first`` N."""
    names = pack_ids(authors.select("author_id", "name"), "author_id")
    authorships = unpack_ids(
        pack_ids(work_authors, "work_id", "author_id").join(names, "author_id"),
        "work_id",
    )
    if first is not None:
        authorships = top_k_per_group(authorships, ["work_id"], ["position"], first)
    return authorships.groupBy("work_id").agg(
        collect_sorted("position", "name")["name"].alias("authors")
    )


def build_search_documents(works: DataFrame, *enrichments: DataFrame) -> DataFrame:
    """Build one document per titled work, joined with ``enrichments`` such as metrics and author names.

    Missing PageRank and citation counts default to 0; missing community and authors are null.
    If ``works`` has ``POSITION_COL``, the enrichments must have it too, assigned the same way.
    """
    passthrough_cols = [
        name for name in ("sent_at", "update_id", POSITION_COL) if name in works.columns
    ]
    return enrich_works(filter_titled_works(works), *enrichments).select(
        *CONTENT_COLUMNS, *ENRICHMENT_COLUMNS, *passthrough_cols
    )


def enrich_works(works: DataFrame, *enrichments: DataFrame) -> DataFrame:
    """Add ``ENRICHMENT_COLUMNS`` to any projection of works, as described in :func:`build_search_documents`."""
    join_keys = (
        [POSITION_COL, "work_id"] if POSITION_COL in works.columns else ["work_id"]
    )
    for enrichment in enrichments:
        works = works.join(enrichment, join_keys, "left")
    col_types = dict(
        zip(ENRICHMENT_COLUMNS, ("double", "bigint", "string", "array<string>"))
    )
    missing_cols = {
        name: lit(None).cast(dtype)
        for name, dtype in col_types.items()
        if name not in works.columns
    }
    return works.withColumns(missing_cols).fillna(
        {"pagerank": 0.0, "citation_count": 0}
    )


def build_postings(
    rows: DataFrame,
    stemmed: bool,
    texts: Mapping[str, str] = SEARCH_FIELDS,
    key: str = "work_id",
    only: DataFrame | None = None,
    with_totals: bool = False,
) -> DataFrame:
    """Build one posting per field, term and ``key``. Text is indexed within each partition, without a shuffle.

    ``texts`` maps each field to its source column. Queries also use this function, which guarantees they
    are analysed the same way as documents. If ``only``, a column of lookup keys, is given, nearly all
    other postings are filtered out inside the task; in a suggestion field, a :func:`prefix_key` matches all
    its completions. See :meth:`InvertedIndex.with_totals` for ``with_totals``.
    """
    slots = None if only is None else collect_distinct_slots(only)

    def build_columns(
        field: str, index: InvertedIndex, batch: pa.RecordBatch
    ) -> dict[str, pa.Array]:
        term_mask = None
        if slots is not None:
            terms = index.terms.to_numpy(zero_copy_only=False)
            term_mask = np.isin(
                hash_slots_numpy(f"{field}:{term}" for term in terms), slots
            )
            for width in (
                range(1, PREFIX_WIDTH + 1) if field in SUGGESTION_FIELDS else ()
            ):
                term_mask |= np.isin(
                    hash_slots_numpy(f"{field}:{term[:width]}*" for term in terms),
                    slots,
                )
        postings = index.postings(batch[key], term_mask)
        return index.with_totals(postings) if with_totals else postings

    key_type = rows.schema[key].dataType.simpleString()
    schema = f"field string, term string, key {key_type}, term_freq int, positions array<int>, field_length int"
    inputs = rows.select(key, *dict.fromkeys(texts.values()))
    return _map_inverted_batches(
        inputs, stemmed, texts, build_columns, schema
    ).withColumnRenamed("key", key)


def build_posting_lists(
    documents: DataFrame,
    stemmed: bool,
    num_shards: int = 1,
    folders: int = 1,
    sample_size: int = 0,
) -> DataFrame:
    """Build posting lists for all fields, with one row per term and bounded-size batch of documents.

    ``members`` holds the postings described in :func:`build_postings`. Input partitions are assigned round-robin to
    ``num_shards`` shards, and each shard's terms are split into ``folders`` by hash slot. Each (shard, folder) pair
    gets its own task and ``POSITION_COL`` value. Postings are small and numerous, so they are shuffled as compressed
    payloads. The first ``sample_size`` documents of each partition get separate lists, flagged by ``IS_SAMPLE_COL``.
    """
    invert_batches = _make_batch_inverter(stemmed, ALL_FIELDS)
    folder_width = slots_per_folder(folders)
    fields = list(ALL_FIELDS)

    def serialize(batches: Batches) -> Batches:
        if (first := next(batches, None)) is None:
            return
        non_empty_batches = filter(
            len, chain([first.slice(0, sample_size), first.slice(sample_size)], batches)
        )
        for i, (batch, field_indexes) in enumerate(invert_batches(non_empty_batches)):
            for folder, payload in serialize_postings(
                field_indexes, batch["work_id"], folder_width
            ).items():
                row = {
                    "folder": folder,
                    "is_sample": i == 0 and sample_size > 0,
                    "payload": payload,
                }
                yield pa.RecordBatch.from_pylist([row])

    def deserialize(batches: Batches) -> Batches:
        for batch in batches:
            for is_sample, payload in zip(batch["is_sample"], batch["payload"]):
                columns = deserialize_postings(payload, fields)
                yield pa.record_batch(
                    {
                        **columns,
                        IS_SAMPLE_COL: pa.repeat(is_sample, len(columns["term"])),
                    }
                )
        pa.default_memory_pool().release_unused()

    inputs = documents.select("work_id", *dict.fromkeys(ALL_FIELDS.values()))
    payloads = inputs.mapInArrow(
        serialize, "folder bigint, is_sample boolean, payload binary"
    )
    partition_id = (spark_partition_id() % num_shards * folders + col("folder")).cast(
        "int"
    )
    partitioned = payloads.withColumn(POSITION_COL, partition_id).repartitionById(
        num_shards * folders, POSITION_COL
    )
    posting_type = "struct<work_id: string, term_freq: int, positions: array<int>, field_length: int>"
    schema = f"field string, term string, members array<{posting_type}>, {IS_SAMPLE_COL} boolean"
    return partitioned.mapInArrow(deserialize, schema).withColumn(
        POSITION_COL, spark_partition_id()
    )


def build_transient_index(
    documents: DataFrame, stemmed: bool, texts: Mapping[str, str] = SEARCH_FIELDS
) -> SearchIndex:
    """Index the given fields for a single batch of requests, where materializing postings isn't worthwhile.

    Spelling correction needs the full term dictionary up front, so the text is scanned once
    here to build it, and again by each search for the terms it needs.
    """
    schema = "field string, term string, doc_freq bigint, occurrences bigint"
    inputs = documents.select(*dict.fromkeys(texts.values()))
    partial_counts = _map_inverted_batches(
        inputs, stemmed, texts, lambda field, index, batch: index.counts(), schema
    )
    dictionary = StagedTable(
        sum_by(partial_counts.filter(col("doc_freq") > 0), "field", "term"),
        "dictionary",
    )
    counts = dictionary.read(documents.sparkSession)
    terms = counts.filter(col("term").isNotNull())
    fields = (
        counts.filter(col("term").isNull())
        .drop("term")
        .toDF("field", "field_docs", "field_terms")
    )

    def read_table(table: str, keys: DataFrame | None) -> DataFrame:
        if table == "postings":
            return build_postings(documents, stemmed, texts, only=keys)
        if table == "spellings":
            return spelling_keys(
                repartition_small_scan(
                    terms.select("term", "field", "doc_freq"), dictionary.path
                )
            )
        return {"documents": documents, "terms": terms, "fields": fields}[table]

    return SearchIndex(read_table, stemmed)


def build_partial_index(
    documents: DataFrame, stemmed: bool, wanted: DataFrame
) -> SearchIndex:
    """Index only the ``field`` and ``term`` pairs in ``wanted``, in a single scan. Supports exact searches only."""
    index_rows = build_postings(
        documents,
        stemmed,
        only=wanted.selectExpr(LOOKUP_KEYS["postings"]),
        with_totals=True,
    )
    index_rows = stage(index_rows.drop("positions"), "postings")
    postings = index_rows.filter(col("term").isNotNull())
    totals = index_rows.filter(col("term").isNull()).select(
        "field", "term_freq", "field_length"
    )
    fields = sum_by(totals.toDF("field", "field_docs", "field_terms"), "field").filter(
        "field_docs > 0"
    )
    tables = {
        "documents": documents,
        "postings": postings,
        "terms": compute_term_statistics(postings),
        "fields": fields,
    }
    return SearchIndex(lambda table, keys: tables[table], stemmed)


def spelling_keys(terms: DataFrame) -> DataFrame:
    """Generate spelling correction keys for searchable terms and autocomplete prefix keys for suggestion terms."""
    completions = with_prefix_keys(terms.filter(col("field").isin(*SUGGESTION_FIELDS)))
    return (
        explode_term_keys(_filter_search_fields(terms))
        .unionByName(completions)
        .drop("field")
    )


def prefix_key(width: Column | int = PREFIX_WIDTH) -> Column:
    """Build the lookup key for all terms in ``field`` that share the first ``width`` characters of ``term``."""
    return concat("field", lit(":"), left("term", lit(width)), lit("*"))


def with_prefix_keys(terms: DataFrame, whole: bool = False) -> DataFrame:
    """Explode to one row per hashed ``key``: each :func:`prefix_key` of the term, and optionally the ``whole`` term."""
    widths = explode(
        sequence(lit(0 if whole else 1), least(length("term"), lit(PREFIX_WIDTH)))
    )
    key = when(col("_width") > 0, prefix_key(col("_width"))).otherwise(
        expr(LOOKUP_KEYS["terms"])
    )
    return (
        terms.withColumn("_width", widths)
        .withColumn("key", xxhash64(key))
        .drop("_width")
    )


def compute_term_statistics(
    postings: DataFrame, with_lengths: bool = False
) -> DataFrame:
    """Compute ``doc_freq`` and ``occurrences`` per field and term.

    If ``with_lengths`` is set, the same pass also emits a row with a null term for each field and ``field_length``.
    """
    if with_lengths:
        grouped = postings.groupingSets(
            [["field", "term"], ["field", "field_length"]],
            "field",
            "term",
            "field_length",
        )
    else:
        grouped = postings.groupBy("field", "term")
    return grouped.agg(
        count("*").alias("doc_freq"), F.sum("term_freq").alias("occurrences")
    )


def compute_field_statistics(counts: DataFrame) -> DataFrame:
    """Compute document and term counts per field from :func:`compute_term_statistics` run with ``with_lengths``.

    Dividing the occurrences for each field length by that length gives the document count without shuffling IDs.
    """
    by_length = filter_not_null(counts, "field_length").withColumnRenamed(
        "occurrences", "terms"
    )
    doc_count = expr("terms DIV field_length")
    return by_length.groupBy("field").agg(
        F.sum(doc_count).alias("field_docs"), F.sum("terms").alias("field_terms")
    )


def with_field_statistics(terms: DataFrame, fields: DataFrame) -> DataFrame:
    """Add ``field_docs`` and ``mean_length``. Uses a broadcast join, as there is only one row per searchable field."""
    stats = fields.select(
        "field",
        "field_docs",
        (col("field_terms") / col("field_docs")).alias("mean_length"),
    )
    return terms.join(broadcast(stats), "field")


def _filter_search_fields(rows: DataFrame) -> DataFrame:
    return rows.filter(col("field").isin(*SEARCH_FIELDS))


def _map_inverted_batches(
    rows: DataFrame,
    stemmed: bool,
    texts: Mapping[str, str],
    build_columns: Callable[[str, InvertedIndex, pa.RecordBatch], dict[str, pa.Array]],
    schema: str,
) -> DataFrame:
    invert_batches = _make_batch_inverter(stemmed, texts)

    def process_partition(batches: Batches) -> Batches:
        for batch, field_indexes in invert_batches(batches):
            for field, index in field_indexes.items():
                columns = build_columns(field, index, batch)
                yield pa.record_batch(
                    {"field": pa.repeat(field, len(columns["term"])), **columns}
                )

    return rows.mapInArrow(process_partition, schema)


def _make_batch_inverter(
    stemmed: bool, texts: Mapping[str, str]
) -> Callable[[Batches], Iterator[tuple[pa.RecordBatch, dict[str, InvertedIndex]]]]:
    """Return a function that yields a task's rows in bounded-size batches, each with an inverted index per field."""
    configs = {
        field: (
            frozenset(SEARCH_STOP_WORDS if field in _FULL_TEXT_FIELDS else ()),
            stemmed and field in _STEMMED_FIELDS,
        )
        for field in texts
    }

    def invert_batches(
        batches: Batches,
    ) -> Iterator[tuple[pa.RecordBatch, dict[str, InvertedIndex]]]:
        analyzers = {config: build_analyzer(*config) for config in configs.values()}
        for batch in chain.from_iterable(map(portions, batches)):
            yield batch, {
                field: build_inverted_index(batch[column], analyzers[configs[field]])
                for field, column in texts.items()
            }
        pa.default_memory_pool().release_unused()

    return invert_batches
