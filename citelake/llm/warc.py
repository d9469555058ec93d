"""Write web pages to WARC archives and read archives of any size in parallel.

A task that starts in the middle of a file can't distinguish a record from a payload that looks like one,
such as a nested archive. Tasks therefore only report candidates: possible record start offsets, each with
the offset of its successor. The actual records are those reachable from offset 0. Pointer jumping
traverses that chain, first within byte-range splits and then across them, in a logarithmic number of steps.

Tasks open archives through Arrow, so the files must be on a shared disk, HDFS, S3, GCS or Azure, optionally
behind a Hadoop mount table.
"""

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    explode,
    expr,
    inline,
    lit,
    sequence,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citelake import files, scratch
from citelake.functions.numbers import total
from citelake.llm.batches import slices
from citelake.llm.rows import deduplicate_by_key, text_or_empty
from citelake.llm.skew import salted_join
from citelake.llm.warc_format import (
    GZIP_MAGIC,
    PLAIN_MAGIC,
    decode_records,
    encode_record,
    resolve_filesystem,
    iter_member_spans,
    payload_digest,
    iter_record_spans,
    split_http,
)
from citelake.operators.relational import union_all
from citelake.session import register_pickle_by_value, task_count

register_pickle_by_value(__name__)

RECORD_SCHEMA = (
    "path string, offset long, length long, record_type string, record_id string, target_uri string, "
    "refers_to string, fields map<string, string>, http_header string, payload binary, payload_digest string"
)
# Standard WARC profile for a revisit record whose payload is identical to another record's.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CANDIDATES_SCHEMA = "path string, part long, compressed boolean, offsets array<long>, successors array<long>, exits array<long>"
_BUFFER_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20
_TYPICAL_HEADER_BYTES = 1 << 10


class CorruptArchiveError(ValueError):
    """Raised when an archive's chain of valid records ends before the end of the file."""


def write_archives(
    pages_df: DataFrame,
    output_dir: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 0,
    compress: bool = True,
) -> DataFrame:
    """Write one record per page to an empty directory, and return each file's ``path``, ``records`` and ``size``.

    The payload is ``html`` encoded as UTF-8, or empty if null. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the smallest ``page_id`` is written as a response and the rest as revisits without a payload.
    The id is stored in the ``Page-ID`` field, and a null ``url`` becomes ``about:blank``. Rows are deduplicated by id,
    rows with a null id are dropped, and other columns are ignored. Pages and URLs are never truncated.

    Each task writes a temporary file and renames it on completion, so a retried task overwrites the same output.
    """
    if files.list_names(pages_df.sparkSession, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    files.make_folder(pages_df.sparkSession, output_dir)
    output_dir = files.resolve_path(pages_df.sparkSession, output_dir)
    date = (
        (fetched_at or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _encode_page_record(page, date, compress)
            for batch in slices(batches)
            for page in batch.to_pylist()
        )
        if (first_record := next(records, None)) is None:
            return
        filename = f"part-{TaskContext.get().partitionId():05d}.warc{'.gz' * compress}"
        filesystem, root = resolve_filesystem(output_dir)
        temp_path = f"{root}/.{filename}.{uuid.uuid4().hex}"
        count = 1
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as archive:
            archive.write(first_record)
            for count, record in enumerate(records, start=2):
                archive.write(record)
            size = archive.tell()
        filesystem.move(temp_path, f"{root}/{filename}")
        yield pa.record_batch(
            {"path": [f"{output_dir}/{filename}"], "records": [count], "size": [size]}
        )

    pages_df = deduplicate_by_key(
        pages_df, "page_id", text_or_empty("html").cast("binary").alias("text"), "url"
    )
    joined_df = pages_df.join(
        scratch.stage(_find_revisits(pages_df, min_revisit_bytes), "revisits"),
        "page_id",
        "left",
    )
    return scratch.stage(
        joined_df.mapInArrow(write_partition, "path string, records long, size long"),
        "archives",
    )


def read_archives(
    spark: SparkSession, path: str, range_bytes: int = 16 << 20, strict: bool = True
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a path into one ``RECORD_SCHEMA`` row per record.

    ``payload_digest`` is computed from the payload as read. An empty file or directory yields no records.
    A truncated or corrupt file raises :class:`CorruptArchiveError` if ``strict`` is set; otherwise it yields the
    records before the corruption. Payloads are never shuffled, and ``range_bytes`` only controls the split size.
    """
    reader = spark.read.options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    files_df = reader.load(files.resolve_path(spark, path), "binaryFile")
    sizes_df = files_df.select(
        col("_metadata.file_path").alias("path"), col("length").alias("size")
    ).where("size > 0")
    num_splits = ceil(col("size") / range_bytes)
    archives = scratch.StagedTable(
        sizes_df, "archive-sizes", parts=total(num_splits), most_parts=F.max(num_splits)
    )
    num_tasks = task_count(spark, archives.totals["parts"], 1, 4)

    splits_df = archives.read(spark).withColumn(
        "part", explode(sequence(lit(0), num_splits - 1))
    )
    candidates_df = scratch.stage(
        _find_candidates(splits_df.repartition(num_tasks), range_bytes),
        "record-candidates",
    )
    reachable_df = _resolve_entry_offsets(
        archives.read(spark), candidates_df, archives.totals["most_parts"] or 0
    )
    if strict:
        end_offsets_df = (
            reachable_df.groupBy("path")
            .agg(F.max("offset").alias("end"))
            .join(archives.read(spark), "path")
        )
        if corrupt_file := end_offsets_df.where("end < size").first():
            raise CorruptArchiveError(
                f"{corrupt_file['path']} has no record at offset {corrupt_file['end']}"
            )
    entry_offsets_df = reachable_df.select(
        "path", expr(f"offset div {range_bytes:d}").alias("part"), "offset"
    )
    return _read_reachable_records(
        candidates_df.drop("exits")
        .join(entry_offsets_df, ["path", "part"])
        .repartition(num_tasks)
    )


def resolve_revisits(records_df: DataFrame) -> DataFrame:
    """Return each record's ``page_id``, the size and digest of its full payload, and the page it refers to.

    The last three are null for a revisit whose original response is missing from the input.
    """
    page_id = col("fields")["page-id"].try_cast("long").alias("page_id")
    payload = struct(
        F.length("payload").cast("long").alias("payload_bytes"), "payload_digest"
    ).alias("payload")
    summary_df = scratch.stage(
        records_df.select("record_id", "record_type", "refers_to", page_id, payload),
        "records",
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    non_revisits_df = summary_df.where(~is_revisit).drop("refers_to")
    originals_df = non_revisits_df.select("record_id", "page_id", "payload").toDF(
        "refers_to", "original", "payload"
    )
    revisits_df = salted_join(
        summary_df.where(is_revisit).drop("payload"), originals_df, "refers_to", "left"
    )
    resolved_df = union_all([non_revisits_df, revisits_df])
    return resolved_df.select(
        "page_id", "payload.*", "record_type", col("original").alias("refers_to")
    )


def _find_revisits(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    """Map pages with a duplicate payload to their ``original``. Uses SHA-256, as SHA-1 collisions can be forged."""
    eligible_df = pages_df.where(F.length("text") >= min_bytes)
    digests_df = scratch.stage(
        eligible_df.select("page_id", "url", unhex(sha2("text", 256)).alias("digest")),
        "digests",
    )
    groups_df = digests_df.groupBy("digest").agg(
        F.min(struct("page_id", "url")).alias("original"), F.count("*").alias("n")
    )
    duplicates_df = salted_join(
        digests_df,
        scratch.stage(groups_df.where("n > 1"), "repeated-payloads"),
        "digest",
    )
    return duplicates_df.where("page_id > original.page_id").select(
        "page_id", "original"
    )


def _encode_page_record(page: dict, date: str, compress: bool) -> bytes:
    def make_record_id(row: dict) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, (date, row['page_id'], row['url'])))).urn}>"

    payload, original = page["text"], page["original"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": page["url"] or "about:blank",
        "WARC-Payload-Digest": payload_digest(payload),
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = make_record_id(original)
        fields["WARC-Refers-To-Target-URI"] = original["url"] or "about:blank"
        fields["WARC-Refers-To-Date"] = date
    header = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return encode_record(
        fields, header.encode() + (b"" if original else payload), compress
    )


def _find_candidates(splits_df: DataFrame, range_bytes: int) -> DataFrame:
    """Scan each split for candidate records: their offsets, successors, and where their chains exit the split."""

    def scan_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (row for batch in batches for row in batch.to_pylist()):
            start = split["part"] * range_bytes
            with _open_archive(split["path"]) as stream:
                compressed = bool(GZIP_MAGIC.match(stream.read(3)))
                stream.seek(start)
                # Read a few extra bytes to match a magic number that straddles the split boundary.
                matches = (GZIP_MAGIC if compressed else PLAIN_MAGIC).finditer(
                    stream.read(range_bytes + 16)
                )
                magic_spans = {
                    start + match.start(): start + match.end()
                    for match in matches
                    if match.start() < range_bytes
                }
                record_spans = (
                    iter_member_spans(stream, magic_spans)
                    if compressed
                    else iter_record_spans(stream, magic_spans.items(), split["size"])
                )
                sorted_spans = sorted(record_spans)
            if sorted_spans:
                offsets, successors = np.array(sorted_spans, np.int64).T.copy()
                *_, last_in_split = _iter_pointer_jumps(offsets, successors)
                split_columns = {
                    "path": [split["path"]],
                    "part": [split["part"]],
                    "compressed": [compressed],
                }
                chain_columns = {
                    "offsets": [offsets],
                    "successors": [successors],
                    "exits": [successors[last_in_split]],
                }
                yield pa.record_batch(split_columns | chain_columns)

    return splits_df.mapInArrow(scan_splits, _CANDIDATES_SCHEMA)


def _resolve_entry_offsets(
    archives_df: DataFrame, candidates_df: DataFrame, max_splits: int
) -> DataFrame:
    """Return the offsets where each file's record chain enters a split, plus the offset where the chain ends."""
    jumps_df = candidates_df.select(
        "path", inline(arrays_zip("offsets", "exits"))
    ).toDF("path", "offset", "target")
    reachable_df = archives_df.select("path", lit(0).cast("long").alias("offset"))
    # A chain can only enter a split at offset 0 or at an exit offset, so this prunes to about one jump per split.
    jumps_df = jumps_df.join(
        jumps_df.select("path", col("target").alias("offset"))
        .distinct()
        .union(reachable_df),
        reachable_df.columns,
    )
    for iteration in range(max_splits.bit_length()):
        if iteration:
            two_hop_df = jumps_df.join(
                jumps_df.toDF("path", "target", "further"), ["path", "target"]
            )
            jumps_df = two_hop_df.select(
                "path", "offset", col("further").alias("target")
            )
        jumps_df = scratch.stage(jumps_df, "jumps")
        reachable_df = scratch.stage(
            reachable_df.union(
                reachable_df.join(jumps_df, reachable_df.columns).select(
                    "path", "target"
                )
            ),
            "reached",
        )
    return reachable_df


def _read_reachable_records(splits_df: DataFrame) -> DataFrame:
    """Decode the candidates that are reachable from each split's entry ``offset``."""
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split in (
            batch[i : i + 1].to_pylist()[0]
            for batch in batches
            for i in range(len(batch))
        ):
            offsets = np.array(split["offsets"])
            successors = np.array(split["successors"])
            is_reachable = offsets == split["offset"]
            for jump in _iter_pointer_jumps(offsets, successors):
                is_reachable[jump[is_reachable]] = True
            byte_ranges = np.column_stack([offsets, successors - offsets])[is_reachable]
            with _open_archive(split["path"]) as stream:
                records = (
                    {
                        "path": split["path"],
                        "offset": offset,
                        "length": length,
                        **_parse_record(*record),
                    }
                    for offset, length in byte_ranges.tolist()
                    for record in decode_records(stream, offset, split["compressed"])
                )
                for output_batch in _batch_records(records):
                    yield pa.RecordBatch.from_pylist(output_batch, schema)

    return splits_df.mapInArrow(read_splits, RECORD_SCHEMA)


def _batch_records(records: Iterator[dict]) -> Iterator[list[dict]]:
    """Group records into batches bounded by decoded size, regardless of the archive's compression ratio."""
    batch, batch_bytes = [], 0
    for record in records:
        batch.append(record)
        batch_bytes += len(record["payload"]) + _TYPICAL_HEADER_BYTES
        if batch_bytes >= _BATCH_BYTES:
            yield batch
            batch, batch_bytes = [], 0
    if batch:
        yield batch


def _iter_pointer_jumps(
    offsets: np.ndarray, successors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the index of each candidate's 1st, 2nd, 4th, ... successor, until all reach the end of their chain."""
    jump = np.searchsorted(offsets, successors).clip(max=len(offsets) - 1)
    jump = np.where(offsets[jump] == successors, jump, np.arange(len(offsets)))
    for _ in range(len(offsets).bit_length() + 1):
        yield jump
        jump = jump[jump]


def _parse_record(fields: dict[str, str], block: bytes) -> dict:
    http_header, payload = split_http(fields, block)
    return {
        "record_type": fields.get("warc-type"),
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields.get("warc-refers-to"),
        "fields": list(fields.items()),
        "http_header": http_header,
        "payload": payload,
        "payload_digest": payload_digest(payload),
    }


def _open_archive(uri: str) -> io.BufferedReader:
    filesystem, path = resolve_filesystem(unquote(uri))
    return io.BufferedReader(filesystem.open_input_file(path), _BUFFER_BYTES)
