import gzip
import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest

from curbline.llm import warc
from tests.llm.support import corpus, sort_rows, generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def make_warc_member(record_number: int, block: bytes, level: int = 6) -> bytes:
    """Build a synthetic gzipped WARC record, formatted as a third-party tool would write it."""
    header = (
        f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:made-up:{record_number}>\r\n"
        f"WARC-Date: 2020-01-01T00:00:00Z\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return gzip.compress(header.encode() + block + b"\r\n\r\n", level)


def read_in_splits(archive: bytes, split_bytes: int) -> list[tuple]:
    reader = warc._ArchiveReader(pa.BufferReader(archive), "test")
    return [
        (member.start, member.end, member.fields.get("warc-record-id"))
        for start in range(0, len(archive), split_bytes)
        for member in reader.members_starting_in(start, start + split_bytes)
    ]


def build_archive(*parts: tuple[int | None, bytes]) -> tuple[bytes, list[tuple]]:
    archive, expected = b"", []
    for record_number, part in parts:
        record_id = None if record_number is None else f"<urn:made-up:{record_number}>"
        expected.append((len(archive), len(archive) + len(part), record_id))
        archive += part
    return archive, expected


def round_trip(spark, pages, output_dir, **options):
    warc.write_archives(pages, str(output_dir))
    records = warc.read_archives(spark, str(output_dir), **options).selectExpr(
        "*", f"bigint(try_element_at(headers, '{warc.PAGE_ID}')) AS page_id"
    )
    resolved = warc.resolve_revisits(records, "page_id", "payload")
    columns = (
        "page_id",
        "url",
        "string(coalesce(original.payload, payload))",
        "original.page_id",
    )
    return sort_rows(resolved.selectExpr(*columns).collect())


def test_edge_case_pages_round_trip(spark, tmp_path, any_task_size):
    html_100_bytes = "é" * 50
    long_html = generate_text("long", 400_000)
    pages = [
        (5, "http://a.example/", html_100_bytes, 3),
        *[(3, "http://a.example/é", html_100_bytes, None)] * 2,
        (None, "http://a.example/", html_100_bytes, 3),
        (6, "http://b.example/", "x" * 99, None),
        (7, "http://b.example/", "x" * 99, None),
        (8, "http://c.example/", long_html, None),
        (
            9,
            "http://d.example/",
            "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x1f\x00",
            None,
        ),
        *[
            (n, "http://hot.example/", "hot " * 30, None if n == 20 else 20)
            for n in range(20, 120)
        ],
    ]
    input_rows = [page[:3] for page in pages] + [
        (10, None, None),
        (11, "a b\r\nWARC-Type: x", ""),
    ]
    expected = [
        *pages,
        (10, "about:blank", "", None),
        (11, "a%20b%0D%0AWARC-Type:%20x", "", None),
    ]
    actual = round_trip(
        spark,
        corpus(spark, input_rows, PAGES_SCHEMA),
        tmp_path / "a b+%",
        split_bytes=50_000,
    )
    assert actual == sort_rows(expected)


def test_archive_is_standard_gzip_with_standard_fields(spark, tmp_path):
    pages = corpus(
        spark, [(n, "http://a.example/", "x" * 100) for n in (1, 2)], PAGES_SCHEMA
    ).coalesce(1)
    files = warc.write_archives(
        pages, str(tmp_path), datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    )
    (path,) = tmp_path.iterdir()
    assert [(row.file.endswith(path.name), row.records) for row in files.collect()] == [
        (True, 2)
    ]
    text = gzip.decompress(path.read_bytes()).decode()
    assert (
        text.count("WARC/1.1\r\n")
        == text.count("WARC-Date: 2024-05-06T07:08:09Z\r\n")
        == 2
    )
    assert text.count("x" * 100) == text.count("WARC-Refers-To: <urn:uuid:") == 1
    with pytest.raises(FileExistsError):
        warc.write_archives(pages, str(tmp_path))


def test_empty_input(spark, tmp_path):
    assert round_trip(spark, corpus(spark, [], PAGES_SCHEMA), tmp_path) == []


def test_extra_columns(spark, tmp_path):
    pages = with_conflicting_columns(corpus(spark, [(1, "u:1", "x")], PAGES_SCHEMA))
    pages = pages.selectExpr("*", "1 AS payload", "2 AS digest", "3 AS first_id")
    assert round_trip(spark, pages, tmp_path) == [(1, "u:1", "x", None)]


@pytest.mark.parametrize("step", [1, 7, 100, 10_000])
def test_splits_read_each_record_once_despite_false_headers_and_corruption(step):
    # The false gzip headers and corruption are intentional. Level 0 stores payloads uncompressed.
    inner_archive = make_warc_member(98, b"inner") + make_warc_member(99, b"inner too")
    corrupted = bytearray(make_warc_member(4, b"checksum fails" * 9, level=0))
    corrupted[-20] ^= 1
    archive, expected = build_archive(
        (None, b"junk \x1f\x8b\x08"),
        (
            1,
            make_warc_member(
                1, b"\x1f\x8b\x08" * 5 + gzip.compress(b"plain gzip"), level=0
            ),
        ),
        (2, make_warc_member(2, inner_archive, level=0)),
        (3, make_warc_member(3, b"")),
        (None, bytes(corrupted)),
        (5, make_warc_member(5, b"after the damage")),
        (None, make_warc_member(6, b"cut short")[:-9]),
    )
    assert read_in_splits(archive, step) == expected


def test_large_nested_archive_is_not_parsed_as_records():
    random_bytes = random.Random(1).randbytes
    inner_archive = b"".join(
        make_warc_member(100 + n, random_bytes(3000)) for n in range(80)
    )
    archive, expected = build_archive(
        (1, make_warc_member(1, random_bytes(100_000))),
        (2, make_warc_member(2, inner_archive, level=0)),
        *((n, make_warc_member(n, random_bytes(3000))) for n in range(3, 40)),
    )
    assert read_in_splits(archive, 20_000) == expected


def test_rejects_multiple_records_in_one_gzip_member():
    archive = gzip.compress(
        gzip.decompress(make_warc_member(1, b"a") + make_warc_member(2, b"b"))
    )
    with pytest.raises(ValueError, match="record by record"):
        read_in_splits(archive, 1000)
