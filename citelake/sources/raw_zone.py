"""The raw zone: harvested records as NDJSON under ``<source>/ingest_date=<date>/delivery=<id>/``.

The zone is append-only: each write adds a delivery of new, immutable files. A delivery becomes visible once
its batch list is committed to a small catalog, and readers select the latest version of each batch.
Writes are therefore atomic: an interrupted write neither corrupts other batches nor exposes partial data.

The readers also support zones with one ``.ndjson`` or ``.ndjson.gz`` file per batch, as written by
single-machine harvesters.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    forall,
    get_json_object,
    isnull,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    spark_partition_id,
    struct,
    substring_index,
    to_json,
    transform,
    when,
    xxhash64,
)

from citelake import files, scratch
from citelake.functions.dates import format_utc_timestamp
from citelake.functions.identifiers import is_null_or_empty, null_if_empty
from citelake.functions.numbers import safe_ratio
from citelake.functions.text import to_sql_literals
from citelake.operators.relational import (
    union_all,
    with_column_computed_once,
    filter_not_null,
)
from citelake.schemas import ID_COLUMN, PROVENANCE, RAW_SCHEMAS, SOURCES
from citelake.session import run_in_parallel
from citelake.sources.commits import CommitLog
from citelake.sources.markup import is_one_json_value, parse_json
from citelake.sources.tables import rebalance_for_write

REJECTED_STATUSES = ("corrupt", "no_id")

# Gzip is not splittable, so large batches are written as multiple files to allow parallel reads.
_MAX_RECORDS_PER_FILE = 250_000
# Files are never compacted, so a delivery that is cheap to shuffle is always rebalanced to one file per day.
_SMALL_DELIVERY = 100_000

_BATCH_KEYS = ["ingest_date", "batch"]
_PARTITION_COLUMNS = ["ingest_date", "delivery"]
_CATALOG_SCHEMA = (
    "harvest string, ingest_date string, batch string, digest string, delivery string"
)

# Path patterns for fully written files. The first matches harvester output; the second also matches Spark part files.
FINISHED_NDJSON_PATTERN = r"\.ndjson(\.gz)?\z"
FINISHED_FILE_PATTERN = rf"{FINISHED_NDJSON_PATTERN}|/part-[^/]*\.json(\.gz)?\z"

_FINISHED_GLOB = "{*.ndjson,*.ndjson.gz,part-*.json,part-*.json.gz}"
_ANY_DATA_GLOB = "{*.ndjson*,part-*.json*}"


def add_ingestion_metadata(
    records: DataFrame,
    source: Column | str,
    batch_id: Column | str,
    ingested_at: Column | datetime,
) -> DataFrame:
    """Add the ingestion timestamp, source and batch id columns used by the raw zone."""
    return records.withColumns(
        {
            "_ingested_at": format_utc_timestamp(lit(ingested_at)),
            "_source": lit(source),
            "_batch_id": lit(batch_id),
        }
    )


def write_raw_zone(
    records: DataFrame,
    root: str,
    source: str,
    compress: bool = True,
    harvest: str | None = "",
) -> None:
    """Commit records with ingestion metadata, upserting by batch within this ``harvest``. Other batches are unaffected.

    Batch ids are only unique per day and harvest, so harvests that share a zone need distinct names;
    None derives the name from a content hash. Batches that are already stored unchanged are
    skipped. Assumes a single writer per source.
    """
    spark = records.sparkSession
    catalog = _open_catalog(records.sparkSession, root, source)
    keyed_records = _with_batch_keys(_drop_non_finite_values(records))
    is_first_commit = catalog.snapshot() is None
    profile = _profile_records(records)
    harvest_name = lit(profile.totals["name"] if harvest is None else harvest).cast(
        "string"
    )
    batches = filter_not_null(profile.read(spark), "batch").select(
        harvest_name.alias("harvest"), *_BATCH_KEYS, "digest"
    )
    sizes = profile.totals["files"], profile.totals["rows"] or 0
    if not is_first_commit:
        changed_batches = batches.join(
            batch_versions(spark, root, source).filter("is_latest"),
            batches.columns,
            "left_anti",
        )
        staged_changes = scratch.StagedTable(
            changed_batches, "batches", rows=count("*")
        )
        if not staged_changes.totals["rows"]:
            return
        if staged_changes.totals["rows"] < profile.totals["batches"]:
            batches = staged_changes.read(spark)
            keyed_records = keyed_records.join(batches, _BATCH_KEYS, "left_semi")
            sizes = None

    with catalog.commit(is_base=is_first_commit) as commit:
        delivery_id = lit(commit.folder.rpartition("/")[2])
        rows = rebalance_for_write(
            keyed_records.drop("batch"), "ingest_date", _SMALL_DELIVERY, sizes
        ).withColumn("delivery", delivery_id)
        writer = rows.write.partitionBy(_PARTITION_COLUMNS).option(
            "maxRecordsPerFile", _MAX_RECORDS_PER_FILE
        )
        run_in_parallel(
            spark,
            lambda: writer.json(
                files.join(root, source),
                mode="append",
                compression="gzip" if compress else "none",
            ),
            lambda: commit.write(
                "batches", batches.withColumn("delivery", delivery_id)
            ),
        )
    if to_compact := catalog.snapshot().due_for_folding():
        with catalog.commit(folding=to_compact) as commit:
            commit.write("batches", to_compact.rows("batches", _CATALOG_SCHEMA))


def content_digest(hash_column: str) -> Column:
    """Aggregate the record hashes in ``hash_column`` into an order-independent digest. Duplicates affect the result."""
    return concat_ws("/", count("*"), F.sum(col(hash_column).cast("decimal(28,0)")))


def batch_versions(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Return all committed versions of the source's batches, with their ``delivery`` and an ``is_latest`` flag."""
    snapshot = _open_catalog(spark, root, source).snapshot()
    versions = (
        snapshot.rows("batches", _CATALOG_SCHEMA).drop("_commit")
        if snapshot
        else spark.read.schema(_CATALOG_SCHEMA).parquet()
    )
    latest_delivery = F.max("delivery").over(
        Window.partitionBy("harvest", *_BATCH_KEYS)
    )
    return versions.withColumn("is_latest", col("delivery") == latest_delivery)


def read_raw_zone(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Read the source's valid records using its declared schema."""
    return accepted_records(classify_lines(read_lines(spark, root, source), source))


def read_lines(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Read ``file_path``, ``line`` and ``delivery`` for the source's current records; empty if it was never harvested.

    Raises ``FileNotFoundError`` if a folder containing a current batch is missing.
    """
    # Read the catalog before listing files, so the listing includes every file of the deliveries it references.
    versions = batch_versions(spark, root, source)
    folder = files.join(root, source)
    fully_current, partly_superseded = _live_deliveries(versions, folder)
    text_df = spark.read.text(
        _paths_if_exists(spark, folder),
        recursiveFileLookup=True,
        pathGlobFilter=_FINISHED_GLOB,
    )
    lines = _with_partition_columns(
        text_df.select(
            col("_metadata.file_path").alias("file_path"), col("value").alias("line")
        )
    )
    line_dfs = [lines.filter(f"delivery IN ({to_sql_literals(['', *fully_current])})")]
    if partly_superseded:
        batch_id = coalesce(get_json_object("line", "$._batch_id"), lit(""))
        candidate_lines = lines.filter(
            f"delivery IN ({to_sql_literals(partly_superseded)})"
        ).withColumn("batch", batch_id)
        superseded_batches = scratch.stage(
            versions.filter("NOT is_latest"), "replaced-batches"
        )
        line_dfs.append(
            candidate_lines.join(
                superseded_batches, [*_PARTITION_COLUMNS, "batch"], "left_anti"
            )
        )
    return union_all(df.select("file_path", "line", "delivery") for df in line_dfs)


def classify_lines(
    lines: DataFrame, source: str, finished: str = FINISHED_FILE_PATTERN
) -> DataFrame:
    """Add ``source``, the parsed ``record`` and a validation ``status`` to one source's lines.

    The status is the first match among ``unfinished`` (the path does not match the ``finished`` regex),
    ``blank``, ``corrupt`` (not a single JSON object matching the declared schema), ``no_id`` and ``ok``.
    """
    status = (
        when(~col("file_path").rlike(finished), "unfinished")
        .when(col("line").rlike(r"\A\s*\z"), "blank")
        .when(
            col("record._unparsed").isNotNull() | ~is_one_json_value("line"), "corrupt"
        )
        .when(is_null_or_empty(col("record")[ID_COLUMN[source]]), "no_id")
        .otherwise("ok")
    )
    # Provenance fields are not in the declared schema. Parse them as strings so a bad value can't mark a line corrupt.
    schema = ", ".join(
        [RAW_SCHEMAS[source], *(f"{name} string" for name in PROVENANCE)]
    )
    record = col("record").dropFields("_unparsed")
    for name, data_type in PROVENANCE.items():
        record = record.withField(name, col("record")[name].try_cast(data_type))
    parsed = with_column_computed_once(
        lines, "record", parse_json("line", schema, allowNonNumericNumbers="false")
    )
    return with_column_computed_once(parsed, "status", status).withColumns(
        {"source": lit(source), "record": record}
    )


def accepted_records(classified_lines: DataFrame) -> DataFrame:
    return classified_lines.filter(col("status") == "ok").select("record.*")


def rejected_lines(classified_lines: DataFrame) -> DataFrame:
    """Return lines that are corrupt or missing an id, with their raw text and rejection reason for debugging."""
    rejected = classified_lines.filter(col("status").isin(*REJECTED_STATUSES))
    return rejected.select("source", "file_path", col("status").alias("reason"), "line")


def list_data_files(spark: SparkSession, root: str) -> DataFrame:
    """List ``source``, ``file_path``, on-disk ``bytes`` and ``modified_at`` for every data file, without opening any."""
    return union_all(
        _list_files(spark, files.join(root, name)).withColumn("source", lit(name))
        for name in SOURCES
    )


def unused_folders(spark: SparkSession, root: str) -> DataFrame:
    """List each ``folder`` that holds an uncommitted delivery or only superseded batches, for manual cleanup."""

    def find_unused_files(source: str) -> DataFrame:
        delivery_files = _with_partition_columns(
            _list_files(spark, files.join(root, source))
        ).filter("delivery <> ''")
        return delivery_files.join(
            batch_versions(spark, root, source).filter("is_latest"),
            _PARTITION_COLUMNS,
            "left_anti",
        )

    folder = regexp_replace("file_path", "/[^/]*$", "").alias("folder")
    return union_all(map(find_unused_files, SOURCES)).select(folder).distinct()


def summarize_line_files(lines: DataFrame) -> DataFrame:
    """Compute the line count and uncompressed size of each NDJSON file. Paths must start with the source name."""
    return (
        lines.filter(col("file_path").contains(".ndjson"))
        .groupBy("file_path")
        .agg(
            count("*").alias("line_count"),
            F.sum(octet_length("line") + 1).alias("bytes"),
        )
        .withColumn("source", substring_index("file_path", "/", 1))
    )


def zone_stats(zone_files: DataFrame) -> DataFrame:
    """Aggregate file count, partition count and size per source, from :func:`list_data_files` or :func:`summarize_line_files`."""
    partition = regexp_replace("file_path", r"(/delivery=[^/]*/part-|/|\A)[^/]*\z", "")
    line_count = (
        [F.sum("line_count").alias("line_count")]
        if "line_count" in zone_files.columns
        else []
    )
    totals = zone_files.groupBy("source").agg(
        count("*").alias("file_count"),
        count_distinct(partition).alias("partitions"),
        *line_count,
        F.sum("bytes").alias("total_bytes"),
    )
    return totals.withColumn("total_mib", safe_ratio(col("total_bytes"), lit(2**20), 2))


def _profile_records(records: DataFrame) -> scratch.StagedTable:
    """Compute the statistics needed to plan a write, in a single pass over the records.

    The result has one row per batch with its ``digest``, one per day and task, and a grand total row. Its totals hold
    the content-derived harvest ``name``, the ``batches`` and ``rows`` counts, and the expected number of output ``files``.
    """
    # Harvest names hash the input records; batch digests hash the stored records. Only NaN and infinity make them differ.
    record_hash = xxhash64(to_json(struct(*sorted(records.columns))))
    with_input_hash = records.withColumns(
        {"_given": record_hash, "_differs": _has_non_finite_values(records)}
    )
    hashed = _with_batch_keys(_drop_non_finite_values(with_input_hash)).select(
        *_BATCH_KEYS,
        spark_partition_id().alias("task"),
        "_given",
        when(col("_differs"), record_hash).otherwise(col("_given")).alias("_stored"),
    )
    group_stats = hashed.groupingSets(
        [_BATCH_KEYS, ["ingest_date", "task"], []], *_BATCH_KEYS, "task"
    ).agg(
        count("*").alias("rows"),
        content_digest("_stored").alias("digest"),
        content_digest("_given").alias("name"),
    )
    harvest_name = F.max(when(isnull("ingest_date"), col("name")))
    return scratch.StagedTable(
        group_stats,
        "inventory",
        name=harvest_name,
        batches=count("batch"),
        rows=F.max("rows"),
        files=count("task"),
    )


def _with_batch_keys(records: DataFrame) -> DataFrame:
    ingest_date = regexp_extract(
        coalesce("_ingested_at", lit("")), r"^\d{4}-\d\d-\d\d", 0
    )
    keys = coalesce(null_if_empty(ingest_date), lit("unknown")), coalesce(
        "_batch_id", lit("")
    )
    return records.withColumns(dict(zip(_BATCH_KEYS, keys)))


def _drop_non_finite_values(records: DataFrame) -> DataFrame:
    """Set NaN and infinite concept scores to null. JSON can't represent them, and as strings they would corrupt the line."""

    def sanitize_score(concept: Column) -> Column:
        return concept.withField(
            "score", when(_is_finite(concept["score"]), concept["score"])
        )

    return (
        records.withColumn("concepts", transform("concepts", sanitize_score))
        if "concepts" in records.columns
        else records
    )


def _has_non_finite_values(records: DataFrame) -> Column:
    return (
        ~forall("concepts.score", _is_finite)
        if "concepts" in records.columns
        else lit(False)
    )


def _is_finite(number: Column) -> Column:
    return F.abs(number) < float("inf")


def _open_catalog(spark: SparkSession, root: str, source: str) -> CommitLog:
    return CommitLog(spark, files.join(root, "deliveries", source))


def _live_deliveries(versions: DataFrame, folder: str) -> tuple[list[str], list[str]]:
    """Return the fully current and the partly superseded delivery ids. There is one id per write, regardless of its size."""
    file_counts = (
        _with_partition_columns(_list_files(versions.sparkSession, folder))
        .groupBy(_PARTITION_COLUMNS)
        .agg(count("*").alias("files"))
    )
    missing_date = F.max(when(col("is_latest") & isnull("files"), col("ingest_date")))
    delivery_states = (
        versions.join(file_counts, _PARTITION_COLUMNS, "left")
        .groupBy("delivery")
        .agg(
            bool_or("is_latest").alias("is_live"),
            bool_and("is_latest").alias("is_intact"),
            missing_date.alias("lost_day"),
        )
    )
    live_rows = delivery_states.filter("is_live").collect()
    if missing_partitions := [
        f"ingest_date={row.lost_day}/delivery={row.delivery}"
        for row in live_rows
        if row.lost_day
    ]:
        raise FileNotFoundError(
            f"committed records are missing from {folder}: {', '.join(missing_partitions)}"
        )
    return [row.delivery for row in live_rows if row.is_intact], [
        row.delivery for row in live_rows if not row.is_intact
    ]


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=_ANY_DATA_GLOB
    )
    file_metadata = reader.load(_paths_if_exists(spark, folder)).select(
        "path", "length", "modificationTime"
    )
    return file_metadata.toDF("file_path", "bytes", "modified_at")


def _paths_if_exists(spark: SparkSession, folder: str) -> list[str]:
    return [folder] if files.exists(spark, folder) else []


def _with_partition_columns(rows: DataFrame) -> DataFrame:
    """Extract ``ingest_date`` and ``delivery`` from ``file_path``. Both are empty for files written directly by a harvester."""
    pattern = r"/ingest_date=([^/]*)/delivery=([^/]*)/[^/]*\z"
    return rows.withColumns(
        {
            name: regexp_extract("file_path", pattern, 1 + i)
            for i, name in enumerate(_PARTITION_COLUMNS)
        }
    )
