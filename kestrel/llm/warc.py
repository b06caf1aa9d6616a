"""WARC archives of web pages: a writer and a sequential reader.

Each record is a gzip member of its own.  The reader walks a file once from its
start: it inflates member after member, frames blocks by Content-Length, and
verifies digests.  Of pages with equal large payloads one is stored in full
and the others as revisit records that refer to it.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from typing import BinaryIO

import pandas as pd
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 16
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "path string, records long, bytes long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, "
           "payload_digest string, payload binary")


def _sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record_id(page_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>"


def _page_id(record_id: str) -> int | None:
    """The page's identifier, or None for a page that has none."""
    _, kind, name = record_id.strip("<>").split(":")
    return int(name) if kind == "page" else None


def to_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One compressed record; a revisit if ``refers_to`` names another page."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    headers = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": _record_id(page_id), "WARC-Date": date,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block),
        "WARC-Block-Digest": _sha1(block), "WARC-Payload-Digest": _sha1(payload)}
    if url is not None:  # control characters and blanks would break the header
        headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
    if refers_to is not None:
        headers |= {"WARC-Refers-To": _record_id(refers_to), "WARC-Profile": PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in headers.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def read_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and block of every record, in file order.

    Holds one record at a time.  Raises ValueError for a cut file, a wrong
    length or a block that does not match its digest.
    """
    rest = stream.read(READ_BYTES)
    while rest:
        inflater, data, size, headers = zlib.decompressobj(31), bytearray(), None, {}
        while not inflater.eof:
            if not rest:
                raise ValueError("the archive ends within a record")
            data += inflater.decompress(rest)
            rest = inflater.unused_data if inflater.eof else stream.read(READ_BYTES)
            if size is None and (end := data.find(b"\r\n\r\n")) >= 0:
                version, *lines = bytes(data[:end]).decode().split("\r\n")
                if not version.startswith("WARC/"):
                    raise ValueError(f"not a WARC record: {version[:40]!r}")
                headers = dict(line.split(": ", 1) for line in lines)
                size, start = int(headers["Content-Length"]), end + 4
        if size is None or len(data) != start + size + 4 or not data.endswith(b"\r\n\r\n"):
            raise ValueError("a record's length does not match its Content-Length")
        block = bytes(data[start:start + size])
        if headers.get("WARC-Block-Digest", _sha1(block)) != _sha1(block):
            raise ValueError(f"damaged block in {headers.get('WARC-Record-ID')}")
        yield headers, block
        rest = rest or stream.read(READ_BYTES)


def _parse(headers: dict[str, str], block: bytes) -> dict:
    head, _, payload = block.partition(b"\r\n\r\n")
    revisit = headers["WARC-Type"] == "revisit"
    size = int(re.search(rb"Content-Length: (\d+)", head)[1])
    if not revisit and (len(payload) != size or _sha1(payload) != headers["WARC-Payload-Digest"]):
        raise ValueError(f"damaged payload in {headers['WARC-Record-ID']}")
    return {"page_id": _page_id(headers["WARC-Record-ID"]), "url": headers.get("WARC-Target-URI"),
            "record_type": headers["WARC-Type"],
            "refers_to": _page_id(headers["WARC-Refers-To"]) if revisit else None, "payload_bytes": size,
            "payload_digest": base64.b32decode(headers["WARC-Payload-Digest"].removeprefix("sha1:")).hex(),
            "payload": None if revisit else payload}


def plan_records(pages: DataFrame, min_revisit_bytes: int = 1000, id_col: str = "page_id",
                 url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id, url, payload, refers_to`` for every page.

    Of equal payloads of at least ``min_revisit_bytes`` bytes the one with the
    largest id is stored, and the others refer to it.  A NULL page is empty.  Pages without
    identifier are always stored, and so is every row that repeats the largest identifier.
    """
    payload = F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).alias("url"),
                        payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    large = rows.where(F.octet_length("payload") >= min_revisit_bytes).select("page_id", "digest")
    stored = large.groupBy("digest").agg(F.max("page_id").alias("stored_id"), F.count(F.lit(1)).alias("n"))
    revisits = (large.join(stored.where("n > 1"), "digest").where("page_id <> stored_id")
                .select("page_id", "digest", F.col("stored_id").alias("refers_to")).distinct())
    # An identifier may repeat with another payload.
    return rows.join(revisits, ["page_id", "digest"], "left").drop("digest")


def _writer(folder: str, date: str) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = fs.FileSystem.from_uri(folder)
        part, number, out, done = TaskContext.get().partitionId(), 0, None, []

        def close() -> None:
            out.close()
            system.move(temporary, done[-1][0])  # a repeated task puts the same file in place

        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    path = f"{root}/part-{part:06d}-{number:04d}.warc.gz"
                    temporary = f"{path}.{uuid.uuid4().hex}"
                    out = system.open_output_stream(temporary, compression=None)
                    done.append([path, 0, 0])
                page_id, refers_to = (None if pd.isna(i) else int(i) for i in (row.page_id, row.refers_to))
                record = to_record(page_id, row.url, row.payload, refers_to, date)
                out.write(record)
                done[-1][1] += 1
                done[-1][2] += len(record)
                if done[-1][2] >= ARCHIVE_BYTES:
                    close()
                    out, number = None, number + 1
        if out is not None:
            close()
        yield pd.DataFrame(done, columns=["path", "records", "bytes"])
    return write


def write_archives(records: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z") -> DataFrame:
    """Write records (see :func:`plan_records`) to new archives in ``folder``.

    ``folder`` is a path or URI that all executors reach.  Returns the list of
    archives: ``path, records, bytes``.  Writing ends before this returns.
    """
    system, root = fs.FileSystem.from_uri(folder)
    system.create_dir(root)
    # Identifiers travel as text: as numbers beside missing ones they would lose digits.
    return (records.select(F.col("page_id").cast("string"), "url", "payload", F.col("refers_to").cast("string"))
            .mapInPandas(_writer(folder, date), MANIFEST).checkpoint())


def read_archives(archives: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """Every record of the listed archives, checked, one archive after another per task.

    Returns ``page_id, url, record_type, refers_to, payload_bytes,
    payload_digest, payload``; the payload is NULL for revisits and without
    ``with_payload``.  The digest is a SHA-1 in lower-case hex.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, _ = fs.FileSystem.from_uri(folder)
        columns = [c.split()[0] for c in RECORDS.split(", ")]

        def frame(rows: list[dict]) -> pd.DataFrame:
            # Integers that may be missing need a type of their own, or they would become fractions.
            return pd.DataFrame({c: pd.Series([r[c] for r in rows], dtype="Int64" if c in ("page_id", "refers_to") else None)
                                 for c in columns})

        for batch in batches:
            for path in batch["path"]:
                rows, size = [], 0
                with system.open_input_stream(path, compression=None) as stream:
                    for headers, block in read_records(stream):
                        row = _parse(headers, block)
                        if not with_payload:
                            row["payload"] = None
                        rows.append(row)
                        size += 200 + len(row["payload"] or b"")
                        if size > 8 << 20:
                            yield frame(rows)
                            rows, size = [], 0
                yield frame(rows)

    # The list keeps the writer's partitions, so reading has as many tasks.
    return archives.select("path").mapInPandas(read, RECORDS)
