"""Write WARC archives, make monolithic ones seekable, and read them back through their indexes.

An archive stored as a single gzip stream can only be read sequentially. `normalize_archives`
decompresses it once, rewrites each record as a separate gzip member and writes a sidecar offset
index, giving every task random access to the records.
"""

from __future__ import annotations

import gzip
import io
import json
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, groupby
from typing import BinaryIO
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    isnotnull,
    lit,
    lpad,
    octet_length,
    regexp_extract,
    replace,
    sha1,
    substring,
    translate,
    url_decode,
    when,
)

from tellerlake.llm import corpus
from tellerlake.sources.scratch import materialize

# Maps each index column to the WARC header it is copied from.
INDEXED_HEADERS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
INDEX_SCHEMA = "archive string, offset long, length long, " + ", ".join(
    f"{name} string" for name in INDEXED_HEADERS
)
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_CHUNK_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20


def write_archives(
    pages: DataFrame,
    target_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: str = "1970-01-01T00:00:00Z",
) -> None:
    """Write one WARC record per row (`page_id`, `url`, `html`) to the new directory `target_dir`.

    Spark's text writer compresses each file as a single gzip stream. Identical payloads of at least
    `min_revisit_bytes` are deduplicated: the lowest id gets a response record, the rest get revisit records.

    Null html becomes an empty payload, long payloads are not truncated, and a null url becomes
    `about:blank`. Null ids sort last. Rows that share the response's id are also written as responses.
    Other columns are ignored, and empty input produces archives with no records.
    """
    payload = corpus.or_empty("html")
    keyed = pages.select(
        "page_id",
        "url",
        payload.alias("payload"),
        corpus.content_key(payload).alias("key"),
    )
    groups = keyed.filter(octet_length("payload") >= min_revisit_bytes).groupBy("key")
    originals = (
        groups.agg(F.min("page_id").alias("original"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    records = keyed.join(
        corpus.materialize_lookup(originals), "key", "left"
    ).withColumn("digest", sha1_base32("payload"))

    is_revisit = isnotnull("original") & ~col("page_id").eqNullSafe(col("original"))
    http_head = format_string(
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n",
        octet_length("payload"),
    )
    records = records.withColumn(
        "block", concat(http_head, when(is_revisit, "").otherwise(col("payload")))
    )
    target_uri = coalesce("url", lit("about:blank"))
    for char in "\r\n ":
        target_uri = replace(target_uri, lit(char), lit(f"%{ord(char):02X}"))
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": target_uri,
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length("block").cast("string"),
    }
    header_lines = (concat(lit(f"{name}: "), value) for name, value in headers.items())
    serialized = records.select(
        concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit(""), "block")
    )
    writer = serialized.write.option("zlib.compress.level", "BEST_SPEED")
    writer.text(target_dir, compression="gzip", lineSep=_BLANK_LINE.decode())


def normalize_archives(
    spark: SparkSession, source_dir: str, target_dir: str, level: int = 6
) -> DataFrame:
    """Rewrite each `.gz` archive in `source_dir` with one gzip member per record, and index it.

    Returns the manifest: `source`, `archive`, `index` and the number of `records`. Record bytes and order
    are preserved. Data is streamed, so neither a file nor a record has to fit in memory. Corrupt input
    raises an error. Each task attempt writes its own files and the manifest lists only those from
    successful attempts, so read through the manifest instead of listing `target_dir`.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.gz")
        .load(source_dir)
    )

    def normalize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for source in chain.from_iterable(batch[0].to_pylist() for batch in batches):
            archive = f"{target_dir}/{uuid4().hex}.warc.gz"
            entry = {"source": source, "archive": archive, "index": f"{archive}.idx"}
            yield pa.RecordBatch.from_pylist(
                [entry | {"records": _normalize_archive(**entry, level=level)}]
            )

    schema = "source string, archive string, index string, records long"
    return materialize(files.select("path").mapInArrow(normalize_partition, schema))


def read_index(manifest: DataFrame) -> DataFrame:
    """Read a manifest's index entries, with `archive` as a full path. Filter them before calling `read_records`."""
    # Collects one path per archive, no more than Spark's own file listing keeps on the driver.
    paths = [row["index"] for row in manifest.select("index").collect()]
    entries = (
        manifest.sparkSession.read.schema(INDEX_SCHEMA)
        .option("mode", "FAILFAST")
        .json(paths)
    )
    index_path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    return entries.withColumn(
        "archive", concat(regexp_extract(index_path, "^.*/", 0), "archive")
    )


def read_records(entries: DataFrame) -> DataFrame:
    """Fetch each index entry's record by offset and add the `http_head` and `payload` columns.

    If a block is not an HTTP message, the entire block is returned as the payload.
    """

    def fetch_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            heads, payloads, buffered_bytes = [], [], 0
            for n_read, (head, payload) in enumerate(_read_messages(batch), start=1):
                heads.append(head)
                payloads.append(payload)
                buffered_bytes += len(payload)
                if buffered_bytes >= _BATCH_BYTES or n_read == len(batch):
                    sub_batch = batch.slice(
                        n_read - len(heads), len(heads)
                    ).append_column("http_head", pa.array(heads))
                    yield sub_batch.append_column(
                        "payload", pa.array(payloads, pa.binary())
                    )
                    heads, payloads, buffered_bytes = [], [], 0

    return entries.mapInArrow(
        fetch_records, f"{entries.schema.toDDL()}, http_head string, payload binary"
    )


def sha1_base32(payload: Column | str) -> Column:
    """Return the SHA-1 digest in RFC 4648 base32, converting 40 bits at a time."""

    def encode(digest: Column) -> Column:
        digits = concat(
            *(
                lpad(conv(substring(digest, pos, 10), 16, 32), 8, "0")
                for pos in range(1, 40, 10)
            )
        )
        return translate(
            digits,
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return corpus.let(sha1(payload), encode)


def extract_page_id(record_id: Column | str) -> Column:
    """Return the page id from a record id generated by `write_archives`, or null if there is none."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _record_id(page_id_col: str) -> Column:
    return format_string(
        "<urn:page:%s:%s>", corpus.or_empty(col(page_id_col).cast("string")), "digest"
    )


def _normalize_archive(source: str, archive: str, index: str, level: int) -> int:
    filesystem, path = _resolve_filesystem(source)
    offset = n_records = 0
    with filesystem.open_input_stream(
        path, None, _CHUNK_BYTES
    ) as raw, _open_output_stream(archive) as out, _open_output_stream(
        index
    ) as sidecar:
        stream = io.BufferedReader(gzip.GzipFile(fileobj=raw, mode="rb"), _CHUNK_BYTES)
        while head := _read_head(stream):
            headers = _parse_headers(head)
            compressor, length = zlib.compressobj(level, wbits=_GZIP_WBITS), 0
            for chunk in chain(
                [head],
                _read_block(stream, int(headers["content-length"])),
                [_BLANK_LINE],
            ):
                length += out.write(compressor.compress(chunk))
            length += out.write(compressor.flush())
            entry = {
                "archive": archive.rpartition("/")[2],
                "offset": offset,
                "length": length,
            }
            entry |= {
                column: headers.get(name) for column, name in INDEXED_HEADERS.items()
            }
            sidecar.write(json.dumps(entry).encode() + b"\n")
            offset, n_records = offset + length, n_records + 1
    return n_records


def _read_head(stream: BinaryIO) -> bytes:
    """Read the next record's header, including the trailing blank line. Return empty bytes at EOF."""
    version = next((line for line in iter(stream.readline, b"") if line.strip()), b"")
    if not version:
        return b""
    if not version.startswith(b"WARC/"):
        raise ValueError(f"expected a WARC record, found {version[:40]!r}")
    lines = [version]
    while lines[-1] not in (b"\r\n", b"\n"):
        lines.append(stream.readline())
        if not lines[-1]:
            raise ValueError("the archive ends inside a record's header")
    return b"".join(lines)


def _read_block(stream: BinaryIO, length: int) -> Iterator[bytes]:
    while length > 0:
        chunk = stream.read(min(length, _CHUNK_BYTES))
        if not chunk:
            raise ValueError("the archive ends inside a record's block")
        length -= len(chunk)
        yield chunk


def _parse_headers(head: bytes) -> dict[str, str]:
    fields = (
        line.partition(":") for line in head.decode(errors="replace").split("\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}


def _read_messages(entries: pa.RecordBatch) -> Iterator[tuple[str, bytes]]:
    locations = zip(
        *(entries[column].to_pylist() for column in ("archive", "offset", "length"))
    )
    for archive, members in groupby(locations, key=lambda location: location[0]):
        filesystem, path = _resolve_filesystem(archive)
        with filesystem.open_input_file(path) as file:
            for _, offset, length in members:
                record = io.BytesIO(
                    zlib.decompress(file.read_at(length, offset), _GZIP_WBITS)
                )
                headers = _parse_headers(_read_head(record))
                block = record.read(int(headers["content-length"]))
                is_http = headers.get("content-type", "").startswith("application/http")
                http_head, _, payload = (
                    block.partition(_BLANK_LINE) if is_http else (b"", b"", block)
                )
                yield http_head.decode("latin-1"), payload


def _open_output_stream(location: str) -> pa.NativeFile:
    filesystem, path = _resolve_filesystem(location)
    filesystem.create_dir(path.rpartition("/")[0])
    return filesystem.open_output_stream(path, None, _CHUNK_BYTES)


def _resolve_filesystem(location: str) -> tuple[fs.FileSystem, str]:
    """Return the filesystem and path for `location`. Spark paths have a URI scheme but are not percent-encoded."""
    return fs.FileSystem.from_uri(
        location if location.startswith("/") else quote(location, safe=":/@")
    )
