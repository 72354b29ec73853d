from __future__ import annotations

import base64
import gzip
import hashlib
import json
from pathlib import Path

import pytest

from tellerlake.llm import warc
from tests.llm.support import sort_rows, generate_text, records, with_clashing_columns
from tests.support import create_df, collect_sorted_tuples

PAGES_SCHEMA = "page_id long, url string, html string"


def round_trip(spark, pages, base_dir, **options):
    warc.write_archives(pages, f"{base_dir}/whole", **options)
    records_df = warc.read_records(
        warc.read_index(
            warc.normalize_archives(spark, f"{base_dir}/whole", f"{base_dir}/seekable")
        )
    )
    return records_df.withColumns(
        {
            "page_id": warc.extract_page_id("record_id"),
            "original": warc.extract_page_id("refers_to"),
        }
    )


def make_warc_record(block: bytes) -> bytes:
    return (
        b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (len(block), block)
    )


def test_round_trip_preserves_pages(spark, tmp_path, without_broadcasts):
    # Synthetic page whose URL and body imitate WARC headers and record delimiters.
    injection_page = (
        3,
        "http://a.example/\r\nWARC-Type: x",
        "é\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n\x00",
    )
    responses = [
        (1, None, None),
        injection_page,
        (4, "u", generate_text(400_000, 1)),
        (-5, "u", "copy"),
        (-5, "u", "copy"),
    ]
    responses += [(None, "u", "alone")]
    revisits = [(2, "u", "", 1), (6, "u", "copy", -5), (None, "u", "copy", -5)]
    pages = with_clashing_columns(create_df(spark, PAGES_SCHEMA, responses + revisits))

    result = round_trip(spark, pages, tmp_path / "a b+c%20")

    def compute_digest(html):
        return (
            "sha1:"
            + base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()
        )

    expected = [
        (page_id, "response", None, compute_digest(html), (html or "").encode())
        for page_id, _, html in responses
    ]
    expected += [
        (page_id, "revisit", original_id, compute_digest(html), b"")
        for page_id, _, html, original_id in revisits
    ]
    columns = ("page_id", "record_type", "original", "payload_digest", "payload")
    assert sort_rows(collect_sorted_tuples(result, *columns)) == sort_rows(expected)


def test_small_payloads_do_not_produce_revisit_records(spark, tmp_path):
    pages = create_df(
        spark,
        PAGES_SCHEMA,
        [(1, "u", "abc"), (2, "u", "abc"), (3, "u", "abcd"), (4, "u", "abcd")],
    )
    result = round_trip(spark, pages, tmp_path, min_revisit_bytes=4)
    assert collect_sorted_tuples(result, "page_id", "original") == [
        (1, None),
        (2, None),
        (3, None),
        (4, 3),
    ]


def test_each_record_is_a_gzip_member_at_its_indexed_offset(spark, tmp_path):
    originals = [
        make_warc_record(b""),
        make_warc_record(bytes(range(256)) * 9000),
        make_warc_record(b"\r\n\r\n"),
    ]
    (tmp_path / "in").mkdir()
    (tmp_path / "in/crawl.warc.gz").write_bytes(gzip.compress(b"".join(originals)))

    (manifest_row,) = records(
        warc.normalize_archives(
            spark, str(tmp_path / "in"), (tmp_path / "out").as_uri()
        )
    )

    archive = Path.from_uri(manifest_row["archive"]).read_bytes()
    entries = map(
        json.loads, Path.from_uri(manifest_row["index"]).read_text().splitlines()
    )
    assert [
        gzip.decompress(archive[e["offset"] :][: e["length"]]) for e in entries
    ] == originals
    assert (
        gzip.decompress(archive) == b"".join(originals) and manifest_row["records"] == 3
    )


def test_truncated_archive_raises(spark, tmp_path):
    # Deliberately truncate the record.
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(make_warc_record(b"0123456789")[:-9])
    )
    with pytest.raises(Exception, match="ends inside a record"):
        warc.normalize_archives(spark, str(tmp_path), str(tmp_path / "_out"))


def test_empty_table(spark, tmp_path):
    assert round_trip(spark, create_df(spark, PAGES_SCHEMA, []), tmp_path).count() == 0
