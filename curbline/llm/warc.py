"""Writer and splittable reader for WARC files (ISO 28500) with one gzip member per record."""

import math
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from curbline import tuning
from curbline.llm.corpus import id_sort_key
from curbline.llm.stages import broadcast_or_shuffle_join, stage
from curbline.sources.files import Location, get_task_file_system

PAGE_ID = "page-id"

_RECORD_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_MAX_STORED_BLOCK_BYTES = 65535

_READ_CHUNK_BYTES = 1 << 13
_BUFFER_BYTES = 1 << 20
_MIN_SPLIT_BYTES = 1 << 22
_MAX_SPLIT_BYTES = 1 << 27


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    least_revisit_bytes: int = 100,
    compression_level: int = 3,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row, with one archive per task.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least `least_revisit_bytes` are
    deduplicated: the page with the smallest id is stored as a response, and the others as revisits
    that refer to it. The id is stored in the custom `PAGE_ID` header. The folder must be new or
    empty. Returns each `file` with its number of `records`.

    Null HTML becomes an empty payload, a null or empty URL becomes `about:blank`, and whitespace in
    URLs is percent-encoded. A null id has no header and sorts last. Rows that tie for the smallest
    id are all written as responses with the same record id. Empty input produces no files, and
    other columns are ignored.
    """
    target = Location(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{target.uri} is not empty")
    target.make()
    payload = F.coalesce("html", F.lit("")).cast("binary")
    payloads_df = pages.select(
        "page_id",
        "url",
        id_sort_key("page_id").alias("id"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    duplicate_digests = stage(
        payloads_df.where(F.length("payload") >= least_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
        .where("first_id < last_id")
        .drop("last_id")
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    manifest_df = broadcast_or_shuffle_join(
        payloads_df, duplicate_digests, ["digest"], "left", spread_by=["id"]
    ).mapInArrow(
        partial(_write_archive, target.uri, date, compression_level),
        "file string, records long",
    )
    return stage(manifest_df).frame


def read_archives(
    spark: SparkSession, folder: str, split_bytes: int | None = None
) -> DataFrame:
    """Read the `*.warc.gz` files under a folder in byte-range splits, returning one row per record.

    No index is needed. Each task scans its split for the gzip magic number, accepts a candidate only
    if it decompresses to a well-formed record with a valid checksum, and emits the records that
    start in its split. The result does not depend on `split_bytes`.

    Columns are `file`, the gzip member's `offset` and `length`, `record_type`, `record_id`,
    `refers_to`, `url`, `headers` (keyed by lowercase name), `http_headers` and `payload`. A corrupt
    range, such as a truncated tail, produces one row of type `damaged`; later records are still read.
    """
    files_df = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(Location(spark, folder).literal)
        .select(F.col("path").alias("file"), "length")
    )
    total_bytes = files_df.agg(F.sum("length")).first()[0] or 0
    target_split_size = total_bytes // tuning.get_max_splits(spark)
    split_size = split_bytes or min(
        max(target_split_size, _MIN_SPLIT_BYTES), _MAX_SPLIT_BYTES
    )
    starts = F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_size))
    splits_df = files_df.where("length > 0").select(
        "file", F.explode(starts).alias("start")
    )
    num_tasks = math.ceil(total_bytes / max(split_size, _MIN_SPLIT_BYTES))
    return splits_df.repartition(
        max(num_tasks, spark.sparkContext.defaultParallelism)
    ).mapInArrow(partial(_read_ranges, split_size), from_arrow_schema(_RECORD_SCHEMA))


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an `original` struct with `columns` from the record a revisit refers to, or null.

    The input is scanned three times, so materialise it first with only the required columns.
    """
    referenced_ids = stage(
        records.select(F.col("refers_to").alias("record_id")).dropna().distinct()
    )
    originals = stage(
        broadcast_or_shuffle_join(records, referenced_ids, ["record_id"], "left_semi")
        .groupBy(F.col("record_id").alias("refers_to"))
        .agg(F.min(F.struct(*columns)).alias("original"))
    )
    return broadcast_or_shuffle_join(
        records, originals, ["refers_to"], "left", spread_by=["record_id"]
    )


def _write_archive(
    folder: str, date: str, level: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = chain.from_iterable(
        batch.slice(offset, 256).to_pylist()
        for batch in batches
        for offset in range(0, batch.num_rows, 256)
    )
    if (first_page := next(pages, None)) is None:
        return
    fs, root = get_task_file_system(folder)
    filename = f"part-{TaskContext.get().partitionId():06}.warc.gz"
    record_count = 0
    # Use a temp file so readers never see a partial archive and a retry replaces the whole file.
    temp_path = f"{root}/_draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path, buffer_size=_BUFFER_BYTES) as archive:
        for page in chain([first_page], pages):
            archive.write(
                zlib.compress(_serialize_record(page, date), level, _GZIP_WBITS)
            )
            record_count += 1
    fs.move(temp_path, f"{root}/{filename}")
    yield pa.record_batch({"file": [f"{folder}/{filename}"], "records": [record_count]})


def _serialize_record(page: dict, date: str) -> bytes:
    def make_record_id(page_id: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, page['digest'] + str(page_id)).urn}>"

    payload = page["payload"]
    is_revisit = page["first_id"] not in (None, page["id"])
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n%b"
        % (len(payload), b"" if is_revisit else payload)
    )
    url = re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), page["url"] or "about:blank"
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["first_id"]) if is_revisit else None,
        PAGE_ID: page["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


class _ArchiveMember(NamedTuple):
    """A byte range of an archive: either a record or corrupt data, which has empty `fields`."""

    start: int
    end: int
    fields: dict[str, str]
    block: bytes


class _ArchiveReader:
    """Reads records from an open archive, starting at any byte offset."""

    def __init__(self, file: pa.NativeFile, name: str):
        self._file = file
        self._name = name
        self._size = file.size()
        self._buffer, self._buffered_from = b"", 0

    def members_starting_in(self, start: int, end: int) -> Iterator[_ArchiveMember]:
        """Yield each record that starts in the range, and any corrupt data directly after it."""
        member = (
            self._foothold(start, end) if start else self._next_record(0, self._size)
        )
        if not start and (first_start := member.start if member else self._size):
            yield _ArchiveMember(0, first_start, {}, b"")
        while member and member.start < end:
            next_member = self._next_record(member.end, self._size)
            if member.start >= start:
                yield member
                if (
                    next_start := next_member.start if next_member else self._size
                ) > member.end:
                    yield _ArchiveMember(member.end, next_start, {}, b"")
            member = next_member

    def _foothold(self, start: int, end: int) -> _ArchiveMember | None:
        """Find a sync point: a top-level record at or before the first record in the range.

        Returns None if the range has no candidate records.
        """
        lookback = _MAX_STORED_BLOCK_BYTES
        while (
            (member := self._next_record(start, end))
            and start
            and not self._is_outer(member)
        ):
            start = max(start - lookback, 0)
            lookback = 2 * lookback
        return member

    def _is_outer(self, member: _ArchiveMember) -> bool:
        """Return True if the member is definitely top-level, not nested in another record's payload.

        A nested archive only appears verbatim in a stored deflate block. That case is ruled out by
        a contiguous run of records that is longer than any such block or reaches the end of the file.
        """
        min_end = min(member.start + _MAX_STORED_BLOCK_BYTES + 1, self._size)
        while member and member.end < min_end:
            member = self._record_at(member.end)
        return member is not None

    def _next_record(self, position: int, end: int) -> _ArchiveMember | None:
        while position < min(end, self._size):
            magic_offset = self._read(
                position, _READ_CHUNK_BYTES + len(_GZIP_MAGIC) - 1
            ).find(_GZIP_MAGIC)
            if 0 <= magic_offset < end - position and (
                member := self._record_at(position + magic_offset)
            ):
                return member
            position += _READ_CHUNK_BYTES if magic_offset < 0 else magic_offset + 1
        return None

    def _record_at(self, start: int) -> _ArchiveMember | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        content = bytearray()
        position = start
        fields, block_start, block_end = None, 0, 0
        while not decompressor.eof:
            compressed = self._read(position, _READ_CHUNK_BYTES)
            position += len(compressed)
            try:
                content += decompressor.decompress(compressed)
            except zlib.error:
                return None
            if not compressed or not b"WARC/".startswith(content[:5]):
                return None
            if not fields and (header_end := content.find(_BLANK_LINE)) >= 0:
                if not (fields := _parse_header_fields(content[:header_end])):
                    return None
                block_start = header_end + len(_BLANK_LINE)
                block_end = block_start + int(fields["content-length"])
            if fields and content.startswith(_BLANK_LINE + b"WARC/", block_end):
                raise ValueError(f"{self._name} is not compressed record by record")
        if not fields or len(content) < block_end or content[block_end:].strip():
            return None
        block = bytes(content[block_start:block_end])
        return _ArchiveMember(
            start, position - len(decompressor.unused_data), fields, block
        )

    def _read(self, position: int, num_bytes: int) -> bytes:
        offset = position - self._buffered_from
        num_bytes = min(num_bytes, self._size - position)
        if offset < 0 or offset + num_bytes > len(self._buffer):
            self._buffer = self._file.read_at(_BUFFER_BYTES, position)
            self._buffered_from, offset = position, 0
        return self._buffer[offset : offset + num_bytes]


def _parse_header_fields(header: bytes) -> dict[str, str] | None:
    """Parse a WARC header into fields keyed by lowercase name, or return None if it is invalid."""
    version, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    split_lines = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in split_lines}
    is_valid = (
        re.fullmatch(r"WARC/\d+\.\d+", version) and _MANDATORY_FIELDS <= fields.keys()
    )
    return fields if is_valid and fields["content-length"].isdecimal() else None


def _read_ranges(
    step: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        uri, start = split["file"], split["start"]
        fs, path = get_task_file_system(uri)
        with fs.open_input_file(path) as file:
            for member in _ArchiveReader(file, uri).members_starting_in(
                start, start + step
            ):
                rows.append(_member_to_row(uri, member))
                buffered_bytes += len(member.block) + member.end - member.start
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _member_to_row(file: str, member: _ArchiveMember) -> dict:
    fields = member.fields
    http_headers = None
    payload = member.block
    if fields.get("content-type", "").lower().startswith("application/http"):
        http_headers, *body = re.split(rb"\r?\n\r?\n", payload, maxsplit=1)
        payload = b"".join(body)
    return {
        "file": file,
        "offset": member.start,
        "length": member.end - member.start,
        "record_type": fields.get("warc-type", "damaged"),
        "record_id": fields.get("warc-record-id"),
        "refers_to": fields.get("warc-refers-to"),
        "url": fields.get("warc-target-uri"),
        "headers": fields,
        "http_headers": http_headers,
        "payload": payload,
    }
