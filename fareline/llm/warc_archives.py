"""Writing pages to WARC archives with an index, and reading selected records back.

Every task writes its own archive of gzip members, one record each, and returns the
index: page, URL, archive, offset, length and payload digest. Reads start from the
index: the chosen records are sorted by archive and offset, and neighbours are fetched
with one byte-range read. A payload that an earlier page already has is written as a
revisit record, which keeps the HTTP headers and names that page.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import posixpath
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fareline import storage
from fareline.llm.common import batch_of, slices, written

INDEX = "page_id long, url string, record_type string, archive string, offset long, length long, payload_digest string"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_BYTES = 1 << 30
READ_BYTES = 8 << 20
MAX_GAP = 64 << 10
TASK_BYTES = 64 << 20


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def page_records(
    pages: DataFrame, id_col: str, url_col: str, payload_col: str, min_revisit_bytes: int
) -> DataFrame:
    """Ids, URLs and payloads, with ``refers_to`` set where a page with a smaller id has the same payload."""
    rows = pages.select(
        pages[id_col].cast("long").alias("page_id"),
        pages[url_col].cast("string").alias("url"),
        F.coalesce(pages[payload_col].cast("string"), F.lit("")).alias("payload"),
    ).withColumn("digest", F.sha1(F.col("payload").cast("binary")))
    digests = written(
        rows.where(F.octet_length("payload") >= min_revisit_bytes).select("page_id", "digest"), "page-digests"
    )
    shared = digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
    revisits = written(
        digests.join(shared.where("last > refers_to"), "digest")
        .where("page_id > refers_to")
        .select("page_id", "digest", "refers_to")
        .distinct(),
        "page-revisits",
    )
    return rows.join(revisits, ["page_id", "digest"], "left")


def write_archives(
    pages: DataFrame,
    folder: str | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    payload_col: str = "html",
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Writes all pages and returns the index, which is written beside the archives.

    ``folder`` defaults to a new one under the cluster's shared folder. A NULL payload is
    written as an empty one. A task that is run again writes a new archive; the index only
    names archives of tasks that finished.
    """
    folder = folder or storage.new_run_dir(pages.sparkSession, "corpus", "archives")
    written_at = dt.datetime.now(dt.UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    fields = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("archive", pa.string())]
        + [("offset", pa.int64()), ("length", pa.int64()), ("payload_digest", pa.string())]
    )

    def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> tuple[str, str, bytes]:
        kind, digest = "response" if refers_to is None else "revisit", base32_sha1(payload)
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
        block = http.encode() + (payload if refers_to is None else b"")
        lines = ["WARC/1.1", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:page:{page_id}>"]
        lines += [f"WARC-Date: {written_at}", "Content-Type: application/http; msgtype=response"]
        lines += [f"WARC-Target-URI: {re.sub(r'[\x00-\x20\x7f]', '%20', url)}"] if url else []
        lines += [f"WARC-Payload-Digest: sha1:{digest}", f"Content-Length: {len(block)}"]
        if refers_to is not None:
            lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {SAME_PAYLOAD}"]
        return kind, digest, "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        out, name, offset = None, "", 0
        try:
            for batch in batches:
                for part in slices(batch, 500):
                    index = []
                    for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in part.columns)):
                        if out is None or offset > ARCHIVE_BYTES:
                            if out is not None:
                                out.close()
                            name, offset = f"pages-{uuid.uuid4().hex}.warc.gz", 0
                            out = system.open_output_stream(posixpath.join(root, name), compression=None)
                        kind, digest, raw = record(page_id, url, payload.encode(), refers_to)
                        member = gzip.compress(raw, compresslevel=1, mtime=0)
                        out.write(member)
                        index.append((page_id, url, kind, name, offset, len(member), digest))
                        offset += len(member)
                    yield batch_of(fields, list(zip(*index)))
        finally:
            if out is not None:
                out.close()

    records = page_records(pages, id_col, url_col, payload_col, min_revisit_bytes)
    index = written(records.select("page_id", "url", "payload", "refers_to").mapInArrow(apply, INDEX), "archive-index")
    return index.withColumn("archive", F.concat(F.lit(f"{folder}/"), "archive"))


def parse_record(raw: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC headers, HTTP headers and payload of one record."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(headers["Content-Length"])].partition(b"\r\n\r\n")
    return headers, dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:]), payload


def read_records(index: DataFrame) -> DataFrame:
    """The records that the rows of ``index`` name, with their payloads.

    A revisit has the digest and size of the full payload, and an empty ``payload``.
    """
    fields = pa.schema(
        [("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())]
        + [("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.string())]
    )

    def ranges(rows: Iterator[tuple[int, str, int, int]]) -> Iterator[list[tuple[int, str, int, int]]]:
        """Neighbouring records that one read fetches."""
        together: list[tuple[int, str, int, int]] = []
        for row in rows:
            if together:
                _, archive, offset, length = together[-1]
                far = row[2] - offset - length > MAX_GAP or row[2] + row[3] - together[0][2] > READ_BYTES
                if archive != row[1] or far:
                    yield together
                    together = []
            together.append(row)
        if together:
            yield together

    def number(text: str | None) -> int | None:
        return int(text) if text and text != "None" else None

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for together in ranges(rows):
            start, end = together[0][2], max(offset + length for _, _, offset, length in together)
            system, path = fs.FileSystem.from_uri(together[0][1])
            with system.open_input_file(path) as file:
                file.seek(start)
                data = file.read(end - start)
            found = []
            for page_id, _, offset, length in together:
                headers, http, payload = parse_record(gzip.decompress(data[offset - start : offset - start + length]))
                refers_to = headers.get("WARC-Refers-To", "")[len("<urn:page:") : -1]
                digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
                size = int(http["Content-Length"])
                found.append((page_id, size, digest, headers["WARC-Type"], number(refers_to), payload.decode()))
            yield batch_of(fields, list(zip(*found)))

    chosen = index.select("page_id", "archive", "offset", "length")
    stretch = F.floor(F.col("offset") / TASK_BYTES)
    # The index is small; tasks are counted by the bytes that they read from the archives.
    tasks = 1 + (chosen.agg(F.sum("length")).first()[0] or 0) // TASK_BYTES
    dealt = chosen.repartition(tasks, "archive", stretch).sortWithinPartitions("archive", "offset")
    return dealt.mapInArrow(apply, RECORDS)
