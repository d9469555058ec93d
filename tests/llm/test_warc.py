import gzip
import io
import random
from datetime import UTC, datetime

import pytest

from citelake.llm import warc
from citelake.llm.warc_format import PLAIN_MAGIC, decode_records, iter_record_spans
from citelake.session import clone_session
from tests.llm.brute_force import reference_pages
from tests.llm.texts import PAGES_SCHEMA, with_dirty_records, make_edge_case_texts
from tests.support import as_dicts, as_mapping, as_tuples, make_df


def record(record_id: str, block: bytes) -> bytes:
    header = f"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID:\r\n <{record_id}>\r\ncontent-length: {len(block)}\r\n\r\n"
    return header.encode() + block + b"\r\n\r\n"


@pytest.mark.parametrize("compress, min_bytes", [(True, 0), (False, 5)])
def test_edge_case_pages_round_trip(spark, tmp_path, compress, min_bytes):
    # The forged records and the header-injection URL are synthetic test data.
    html_by_id = (
        make_edge_case_texts()
        | {50: (record("forged", b"x") * 40).decode()}
        | dict.fromkeys(range(100, 160), "hot")
    )
    urls = {
        0: "https://example.com/é",
        1: "http://a/\r\nContent-Length: 0\r\n\r\n",
        2: "http://a/" + "x" * 99_999,
    }
    pages = with_dirty_records(
        make_df(
            spark,
            PAGES_SCHEMA,
            [(i, urls.get(i), html) for i, html in html_by_id.items()],
        )
    )
    output_dir = str(tmp_path / "with space")
    write_summary = warc.write_archives(
        pages, output_dir, datetime(2024, 5, 1, tzinfo=UTC), min_bytes, compress
    )
    assert sum(row["records"] for row in as_dicts(write_summary)) == len(html_by_id)

    records = warc.read_archives(spark, output_dir, range_bytes=20_000)
    assert as_tuples(warc.resolve_revisits(records)) == reference_pages(
        html_by_id, min_bytes, "sha1:"
    )
    records_by_page = {
        int(dict(row["fields"])["page-id"]): row for row in as_dicts(records)
    }
    for page_id, row in records_by_page.items():
        assert row["payload"] == (
            (html_by_id[page_id] or "").encode()
            if row["record_type"] == "response"
            else b""
        )
    assert [records_by_page[i]["target_uri"] for i in (0, 2, 3)] == [
        urls[0],
        urls[2],
        "about:blank",
    ]


@pytest.mark.parametrize("range_bytes", [37, 1 << 20])
def test_archives_nested_in_payloads_are_not_parsed_as_records(
    spark, tmp_path, range_bytes
):
    # Synthetic adversarial payloads: complete archives, and a header whose length points exactly to the next real record.
    inner = record("inner", b"decoy")
    blocks = [
        inner * 5,
        b"",
        inner[:-4],
        gzip.compress(inner) * 3,
        b"WARC/1.1\r\n" * 9 + b"\x1f\x8b\x08" * 9,
        b"last",
    ]
    records = [record(str(i), block) for i, block in enumerate(blocks)]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    (tmp_path / "stored.warc.gz").write_bytes(
        b"".join(gzip.compress(raw_record, compresslevel=0) for raw_record in records)
    )
    (tmp_path / "solid.warc.gz").write_bytes(gzip.compress(b"".join(records)))
    (tmp_path / "empty.warc").touch()
    (tmp_path / "notes.txt").write_bytes(inner)
    actual = as_dicts(warc.read_archives(spark, str(tmp_path), range_bytes))
    assert sorted(
        (row["record_id"].strip(), row["payload"]) for row in actual
    ) == sorted([(f"<{i}>", block) for i, block in enumerate(blocks)] * 3)


def test_large_runs_of_false_positive_magic_bytes_are_scanned_once(spark, tmp_path):
    # Synthetic adversarial payloads: version lines that also parse as header fields, with no, one shared, or per-line Content-Length.
    line = b"a: WARC/1.0\r\n"
    length_header = b"Content-Length: 0\r\n"
    blocks = [
        line * 80_000,
        line * 80_000 + length_header + b"\r\n",
        (line + length_header) * 30_000 + b"\r\n",
        b"last",
    ]
    archive = b"".join(record(str(i), block) for i, block in enumerate(blocks))

    class LineCountingStream(io.BytesIO):
        lines = 0

        def readline(self) -> bytes:
            self.lines += 1
            return super().readline()

    stream = LineCountingStream(archive)
    version_lines = [match.span() for match in PLAIN_MAGIC.finditer(archive)]
    assert (
        len(list(iter_record_spans(stream, version_lines, len(archive))))
        == len(blocks) + 80_000 + 1
    )
    assert stream.lines <= archive.count(b"\n")
    (tmp_path / "plain.warc").write_bytes(archive)
    assert sorted(
        row["payload"] for row in as_dicts(warc.read_archives(spark, str(tmp_path)))
    ) == sorted(blocks)


@pytest.mark.parametrize(
    "name, encode", [("a.warc", bytes), ("a.warc.gz", gzip.compress)]
)
def test_truncated_file_raises_when_strict_and_returns_intact_records_otherwise(
    spark, tmp_path, name, encode
):
    # The second record is deliberately truncated.
    first_record = encode(record("whole", b"kept"))
    (tmp_path / name).write_bytes(
        first_record
        + encode(record("cut", record("inner", b"decoy") + b"padding"))[:-9]
    )
    with pytest.raises(warc.CorruptArchiveError, match=f"offset {len(first_record)}"):
        warc.read_archives(spark, str(tmp_path))
    assert as_mapping(
        warc.read_archives(spark, str(tmp_path), strict=False), "offset", "payload"
    ) == {0: b"kept"}


def test_single_member_gzip_archive_is_decompressed_incrementally(spark, tmp_path):
    blocks = [random.Random(seed).randbytes(100_000) for seed in range(100)]
    archive = gzip.compress(
        b"".join(record("r", block) for block in blocks), compresslevel=1
    )
    stream = io.BytesIO(archive)
    assert next(decode_records(stream, 0, compressed=True))[1] == blocks[0]
    assert stream.tell() < len(archive) / 50
    (tmp_path / "solid.warc.gz").write_bytes(archive)
    assert [
        row["payload"] for row in as_dicts(warc.read_archives(spark, str(tmp_path)))
    ] == blocks


def test_written_files_are_standard_gzip_and_never_overwritten(spark, tmp_path):
    pages = make_df(spark, PAGES_SCHEMA, [(1, "http://example.com/", "<p>hi</p>")])
    warc.write_archives(pages, str(tmp_path))
    [archive] = tmp_path.iterdir()
    header, _, block = gzip.decompress(archive.read_bytes()).partition(b"\r\n\r\n")
    assert header.startswith(b"WARC/1.1\r\n") and header.endswith(
        b"Content-Length: %d" % (len(block) - 4)
    )
    assert block.startswith(b"HTTP/1.1 200 OK\r\n") and block.endswith(
        b"\r\n\r\n<p>hi</p>\r\n\r\n"
    )
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, str(tmp_path))


def test_archives_round_trip_through_viewfs_mount_table(spark, tmp_path):
    viewfs_session = clone_session(
        spark, {"fs.viewfs.mounttable.lake.link./crawl": tmp_path.as_uri()}
    )
    warc.write_archives(
        make_df(viewfs_session, PAGES_SCHEMA, [(1, None, "hi")]),
        "viewfs://lake/crawl/new",
    )
    assert as_tuples(
        warc.read_archives(viewfs_session, "viewfs://lake/crawl/new"), "payload"
    ) == [(b"hi",)]


def test_empty_input_produces_no_records(spark, tmp_path):
    assert warc.write_archives(
        make_df(spark, PAGES_SCHEMA, []), str(tmp_path)
    ).isEmpty()
    assert warc.resolve_revisits(warc.read_archives(spark, str(tmp_path))).isEmpty()
