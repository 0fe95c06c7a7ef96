"""WARC archives of web pages with a two-level capture index.

Pages are written as gzipped WARC records, one file a task. Of pages with equal
payloads only the one with the largest id keeps it (a *response* record); the
others are *revisit* records that refer to it. The capture index sorts all
records by their URL with the host reversed (``org,example)/path``) and stores
the lines in compressed blocks; a sparse directory knows the first and last key
of every block. A lookup narrows the directory, searches one block by bisection
and reads just the record's bytes.

Files are named by chance and listed only by tasks that succeeded, so leftovers
of lost executors are never read. The archive folder must be reachable from all
executors; any file system that pyarrow knows will do.

Defined results for odd rows: a NULL payload counts as empty; a NULL URL is
written as ``about:blank``; among equal payloads, all rows with the largest id
are responses, and rows without an id come last; an empty table gives an
archive without files.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote, urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nimbus.session import new_folder, write_and_read
from nimbus.sources.tables import read_table

FILE_BYTES = 1 << 30
BLOCK_LINES = 3000
READ_BYTES = 8 << 20  # stored bytes that one task reads back
ENTRY = "url_key string, file string, offset long, length long"
NAME = "urn:nimbus:page:"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


@dataclass(frozen=True)
class Archive:
    """An archive folder and the directory of its index blocks."""

    folder: str
    directory: DataFrame


def url_key(url: str | None) -> str:
    """URL with the host's parts reversed, so that pages of one site sort together."""
    try:
        parts = urlsplit(url or "about:blank")
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return quote(url, safe=":/?&=,")
    rest = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return quote(f"{host}{port}){rest}", safe="):/?&=,;%+~@!$'*")


def _digest(payload: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id, url: str | None, payload: bytes, refers_to, captured: str) -> bytes:
    """One gzipped WARC record; a revisit if ``refers_to`` is given."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <{NAME}{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {quote(url or 'about:blank', safe=':/?#[]@!$&()*+,;=%~' + chr(39))}",
        f"WARC-Date: {captured}",
        f"WARC-Payload-Digest: {_digest(payload)}",
        "Content-Type: application/http;msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <{NAME}{refers_to}>", f"WARC-Profile: {PROFILE}"]
    return zlib.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", 3, wbits=31)


def parse(stored: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload of a record."""
    fields = lambda head: dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    head, _, rest = zlib.decompress(stored, wbits=31).partition(b"\r\n\r\n")
    warc = fields(head)
    http, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, fields(http), payload


def check_payload(warc: dict[str, str], http: dict[str, str], payload: bytes) -> None:
    """Fail if a response's payload is not the one its header describes; revisits have none."""
    if warc["WARC-Type"] != "response":
        return
    found = len(payload), _digest(payload)
    told = int(http["Content-Length"]), warc["WARC-Payload-Digest"]
    if found != told:
        raise ValueError(f"Damaged record {warc['WARC-Record-ID']}: payload is {found}, header says {told}")


def _open(folder: str) -> tuple[fs.FileSystem, str]:
    system, path = fs.FileSystem.from_uri(folder)
    return system, path.rstrip("/")


def mark_revisits(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``refers_to``, the id of the page that keeps an equal payload, if another does."""
    pages = pages.withColumn("payload", F.coalesce(F.col("html"), F.lit("")).cast("binary"))
    sized = pages.withColumn("_digest", F.when(F.octet_length("payload") >= min_bytes, F.sha1("payload")))
    keepers = sized.groupBy("_digest").agg(F.max("page_id").alias("_keeper"), F.count("*").alias("_n")).where("_n > 1")
    other = F.col("page_id").isNull() | (F.col("page_id") != F.col("_keeper"))
    return sized.join(keepers, "_digest", "left").withColumn("refers_to", F.when(other, F.col("_keeper")))


def write_archive(pages: DataFrame, folder: str, min_bytes: int = 0) -> Archive:
    """Write ``pages`` (``page_id``, ``url``, ``html``) and the capture index to ``folder``."""
    captured = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _open(folder)
        out, name, offset = None, "", 0
        try:
            for batch in batches:
                entries = []
                for page_id, url, payload, refers_to in batch.itertuples(index=False):
                    if out is None or offset > FILE_BYTES:
                        if out is not None:
                            out.close()
                        system.create_dir(path)
                        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                        out = system.open_output_stream(f"{path}/{name}", compression=None)
                    stored = record(page_id, url, payload, refers_to, captured)
                    out.write(stored)
                    entries.append((url_key(url), name, offset, len(stored)))
                    offset += len(stored)
                yield pd.DataFrame(entries, columns=["url_key", "file", "offset", "length"])
        finally:
            if out is not None:
                out.close()

    def write_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _open(folder)
        name, offset = f"{uuid.uuid4().hex}.index.gz", 0
        out, rest = None, pd.DataFrame()
        for batch in _then_none(batches):
            rest = rest if batch is None else pd.concat([rest, batch])
            while len(rest) >= BLOCK_LINES or batch is None and len(rest):
                lines, rest = rest[:BLOCK_LINES], rest[BLOCK_LINES:]
                text = "\n".join(f"{k} {f} {o} {n}" for k, f, o, n in lines.itertuples(index=False))
                stored = zlib.compress(text.encode(), wbits=31)
                out = out or system.open_output_stream(f"{path}/{name}", compression=None)
                out.write(stored)
                keys = lines["url_key"]
                yield pd.DataFrame(
                    [(keys.iloc[0], keys.iloc[-1], name, offset, len(stored), lines["length"].sum())],
                    columns=["first_key", "last_key", "file", "offset", "length", "record_bytes"],
                )
                offset += len(stored)
        if out is not None:
            out.close()

    # Ids travel as text: pandas would round large numbers in a column with NULLs.
    as_text = lambda c: F.col(c).cast("string").alias(c)
    records = mark_revisits(pages, min_bytes).select(as_text("page_id"), "url", "payload", as_text("refers_to"))
    entries = write_and_read(records.mapInPandas(write_records, ENTRY), "warc-entries")
    order = ["url_key", "file", "offset"]
    blocks = (
        entries.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .mapInPandas(write_blocks, "first_key string, last_key string, file string, offset long, length long, record_bytes long")
    )
    return Archive(folder, write_and_read(blocks, "warc-directory"))


def _then_none(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame | None]:
    yield from batches
    yield None


def _read(system: fs.FileSystem, path: str, offset: int, length: int) -> bytes:
    with system.open_input_file(path) as file:
        return file.read_at(length, offset)


def _lines(block: bytes) -> list[list[str]]:
    return [line.rsplit(" ", 3) for line in zlib.decompress(block, wbits=31).decode().split("\n")]


def find(archive: Archive, url: str) -> list[tuple[dict[str, str], dict[str, str], bytes]]:
    """All records of one URL, by way of the directory and one block or few."""
    key, found = url_key(url), []
    system, path = _open(archive.folder)
    for block in archive.directory.where((F.col("first_key") <= key) & (F.col("last_key") >= key)).collect():
        lines = _lines(_read(system, f"{path}/{block.file}", block.offset, block.length))
        for _, file, offset, length in lines[bisect_left(lines, key, key=lambda x: x[0]) :]:
            if _ != key:
                break
            found.append(parse(_read(system, f"{path}/{file}", int(offset), int(length))))
    return found


def read_records(archive: Archive) -> DataFrame:
    """Every record in the index: ids, sizes, digests, types and payloads.

    Fails if a payload differs in length or digest from what its header says.
    """
    folder = archive.folder

    def read_index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _open(folder)
        for batch in batches:
            for block in batch.itertuples():
                lines = _lines(_read(system, f"{path}/{block.file}", block.offset, block.length))
                yield pd.DataFrame(lines, columns=["url_key", "file", "offset", "length"]).astype(
                    {"offset": "int64", "length": "int64"}
                )

    def read_payloads(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, path = _open(folder)
        number = lambda name: int(name) if (name := name.strip("<>").removeprefix(NAME)) else None
        for batch in batches:
            for name, entries in batch.groupby("file", sort=False):
                rows = []
                with system.open_input_file(f"{path}/{name}") as file:
                    for entry in entries.itertuples():
                        warc, http, payload = parse(file.read_at(entry.length, entry.offset))
                        check_payload(warc, http, payload)
                        refers_to = warc.get("WARC-Refers-To")
                        rows.append(
                            (
                                number(warc["WARC-Record-ID"]), warc["WARC-Target-URI"], int(http["Content-Length"]),
                                warc["WARC-Payload-Digest"].removeprefix("sha1:"), warc["WARC-Type"],
                                refers_to and number(refers_to), payload,
                            )
                        )
                columns = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
                yield pd.DataFrame(rows, columns=columns, dtype=object)

    stored = archive.directory.agg(F.sum("record_bytes")).first()[0] or 0
    return (
        archive.directory.mapInPandas(read_index, ENTRY)
        .repartition(1 + stored // READ_BYTES, "file", F.floor(F.col("offset") / READ_BYTES))
        .sortWithinPartitions("file", "offset")
        .mapInPandas(
            read_payloads,
            "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
            "refers_to long, payload binary",
        )
    )


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages and list the records that the archive gives back."""
    archive = write_archive(read_table(spark, folder, "pages"), new_folder(spark, "warc"))
    return read_records(archive).drop("payload", "url")
