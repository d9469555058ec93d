"""Encode and decode individual WARC records (ISO 28500), either uncompressed or as one gzip member each."""

import base64
import hashlib
import io
import re
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping
from contextlib import suppress
from typing import BinaryIO
from urllib.parse import quote, urlsplit

from pyarrow import fs

from citelake.session import register_pickle_by_value

register_pickle_by_value(__name__)

PLAIN_MAGIC = re.compile(rb"WARC/\d\.\d+\r\n")
GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")

_BLANK_LINE = b"\r\n\r\n"
_FIELD_PATTERN = re.compile(r"([!-9;-~]+):(.*)\r\n")
_LENGTH_PATTERN = re.compile("[0-9]{1,18}")
_INFLATE_CHUNK_BYTES = 4096


class InvalidRecordError(ValueError):
    """Raised when the bytes at an offset are not a complete, valid record."""


class _ChainedStream(io.RawIOBase):
    """A readable stream over an iterator of byte chunks."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = filter(None, chunks)
        self._unread = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        chunk = self._unread or memoryview(next(self._pieces, b""))
        size = min(len(buffer), len(chunk))
        buffer[:size], self._unread = chunk[:size], chunk[size:]
        return size


def payload_digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(fields: Mapping[str, object], block: bytes, compress: bool) -> bytes:
    """Serialise a record, omitting fields set to None and percent-encoding control characters in the rest."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    lines = [
        re.sub(r"[\x00-\x1f\x7f]", lambda match: quote(match[0]), line)
        for line in lines
    ]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    record = b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, level=1, wbits=31) if compress else record


def decode_records(
    stream: BinaryIO, offset: int, compressed: bool
) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` for the record at ``offset``, or for every record in the gzip member there.

    Field names are lowercased. A member may hold an entire archive, so it is decompressed lazily.
    """
    stream.seek(offset)
    if not compressed:
        yield _read_record(stream)
        return
    member = io.BufferedReader(_ChainedStream(_inflate_member(stream)))
    while member.peek(1):
        yield _read_record(member)


def iter_member_spans(
    stream: BinaryIO, offsets: Iterable[int]
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for each offset that starts a gzip member containing WARC records."""
    for offset in offsets:
        stream.seek(offset)
        with suppress(InvalidRecordError):
            for index, chunk in enumerate(filter(None, _inflate_member(stream))):
                if index == 0 and not PLAIN_MAGIC.match(chunk):
                    raise InvalidRecordError("a gzip member of something else")
            yield offset, stream.tell()


def iter_record_spans(
    stream: BinaryIO, version_line_spans: Iterable[tuple[int, int]], file_size: int
) -> Iterator[tuple[int, int]]:
    """Yield ``(start, end)`` for each complete uncompressed record that begins at one of the version lines.

    Spans must be in ascending order. Each header is parsed once, even if it contains several version lines,
    and content blocks are never read.
    """
    starts_by_end = defaultdict(list)
    block_ends = {}
    scanned_offset = 0
    for offset, fields_start in version_line_spans:
        if fields_start >= scanned_offset:
            stream.seek(fields_start)
            block_ends = _find_block_ends(stream)
            scanned_offset = stream.tell()
        if fields_start in block_ends:
            starts_by_end[block_ends[fields_start]].append(offset)
    for block_end, offsets in sorted(starts_by_end.items()):
        stream.seek(min(block_end, file_size))
        if stream.read(len(_BLANK_LINE)) == _BLANK_LINE:
            yield from ((offset, block_end + len(_BLANK_LINE)) for offset in offsets)


def split_http(fields: Mapping[str, str], block: bytes) -> tuple[str | None, bytes]:
    """Split a block into its HTTP header and payload. A non-HTTP block is returned as the payload, with no header."""
    if not fields.get("content-type", "").startswith("application/http"):
        return None, block
    header, _, payload = block.partition(_BLANK_LINE)
    return header.decode("latin-1"), payload


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path to an Arrow filesystem and path."""
    if not urlsplit(path).scheme:
        return fs.LocalFileSystem(), path
    return fs.FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", path), safe="/:@"))


def _read_record(stream: BinaryIO) -> tuple[dict[str, str], bytes]:
    fields = _read_fields(stream)
    block = stream.read(int(fields["content-length"]))
    _read_record_end(stream)
    return fields, block


def _read_fields(stream: BinaryIO) -> dict[str, str]:
    if not PLAIN_MAGIC.fullmatch(stream.readline()):
        raise InvalidRecordError("no version line")
    values_by_name = defaultdict(list)
    for _, name, value in _iter_fields(stream):
        values_by_name[name].append(value)
    fields = {name: ", ".join(values) for name, values in values_by_name.items()}
    if not _LENGTH_PATTERN.fullmatch(fields.get("content-length", "")):
        raise InvalidRecordError("no length")
    return fields


def _find_block_ends(stream: BinaryIO) -> dict[int, int]:
    """Map field offsets to the block's end offset, where the rest of the header has exactly one Content-Length."""
    valid_starts = []
    pending_starts = []
    content_length = ""
    try:
        for start, name, value in _iter_fields(stream, stream.tell()):
            pending_starts.append(start)
            if name == "content-length":
                valid_starts, pending_starts, content_length = pending_starts, [], value
    except InvalidRecordError:
        return {}
    return (
        dict.fromkeys(valid_starts, stream.tell() + int(content_length))
        if _LENGTH_PATTERN.fullmatch(content_length)
        else {}
    )


def _iter_fields(stream: BinaryIO, start: int = 0) -> Iterator[tuple[int, str, str]]:
    """Yield ``(offset, lowercase name, value)`` for each field up to the next blank line, counting from ``start``."""
    line = stream.readline()
    while line != b"\r\n":
        if not (match := _FIELD_PATTERN.fullmatch(line.decode(errors="replace"))):
            raise InvalidRecordError("a malformed field")
        parts, size = [match[2].strip(" \t")], len(line)
        while (line := stream.readline()).startswith((b" ", b"\t")):
            parts.append(line.decode(errors="replace").strip())
            size += len(line)
        yield start, match[1].lower(), " ".join(parts)
        start += size


def _read_record_end(stream: BinaryIO) -> None:
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise InvalidRecordError("no blank line after the block")


def _inflate_member(stream: BinaryIO) -> Iterator[bytes]:
    """Decompress one gzip member in chunks, leaving the stream positioned at the end of the member."""
    decompressor = zlib.decompressobj(wbits=31)
    while not decompressor.eof:
        if not (compressed_chunk := stream.read(_INFLATE_CHUNK_BYTES)):
            raise InvalidRecordError("a gzip member that is cut off")
        try:
            yield decompressor.decompress(compressed_chunk)
        except zlib.error as error:
            raise InvalidRecordError("no gzip member") from error
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
