"""Web archives with a two-level capture index.

Pages are written as WARC records, each a gzip member of its own, so any record
can be read by its place and length alone. The index sorts captures by their
URL with the host reversed, which keeps a site together, and stores them in
compressed blocks; a sparse directory has one entry per block. A lookup finds
the block by binary search in the directory, the capture in the block, and
reads the record with a range read.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import uuid
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.dataset as ds
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rulebook.llm.staging import join_groups, saved, slices
from rulebook.sinks.tables import new_run_folder

#: Captures in an index block.
BLOCK = 2_000
END = b"\r\n"
PAGE = "urn:page:"
CAPTURE = "key string, page_id long, file string, offset long, length long"
ENTRY = "first string, last string, file string, offset long, length long"


@dataclass(frozen=True)
class CaptureIndex:
    """Where the directory of an index is stored."""

    directory: str


def url_key(url: str | None) -> str:
    """The URL with its host reversed: ``com,example,www)/path?query``. Text that is no URL is its own key.

    Tabs, line feeds and backslashes are written as ``\\t``, ``\\n`` and ``\\\\``,
    since a block of the index separates fields and lines by them.
    """
    try:
        parts = urlsplit(url or "")
        host = parts.hostname
    except ValueError:
        host = None
    key = url or ""
    if host:
        key = ",".join(reversed(host.split("."))) + ")" + (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return key.replace("\\", "\\\\").replace("\t", "\\t").replace("\n", "\\n")


def record(page_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record: the page as an HTTP response, or its headers alone when another record has the payload."""
    http = END.join([b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=utf-8", b"Content-Length: %d" % len(payload), b"", b""])
    block = http + (payload if refers_to is None else b"")
    # A line break in a URL would end the header.
    target = "".join((url or "about:blank").splitlines())
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE}{page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if refers_to is not None:
        head |= {"WARC-Refers-To": f"<{PAGE}{refers_to}>", "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in head.items()), f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode() + block + END + END


def parse(data: bytes) -> dict:
    """The fields of a record: headers in lower case, the stated payload length and the payload held."""
    head, _, rest = data.partition(END + END)
    fields = {k.lower(): v for k, _, v in (line.partition(": ") for line in head.decode().split("\r\n")[1:])}
    http, _, payload = rest[: int(fields["content-length"])].partition(END + END)
    length = next(int(line[16:]) for line in http.split(END) if line.startswith(b"Content-Length: "))
    return fields | {"payload_bytes": length, "payload": payload}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64()}
    fields = [f.split() for f in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[t]) for c, (_, t) in zip(list(zip(*rows)) or [()] * len(fields), fields)], [n for n, _ in fields])


def _opened(folder: str, kind: str):
    """A new file in ``folder`` under a name that no other attempt of the task uses."""
    system, path = FileSystem.from_uri(folder)
    system.create_dir(path, recursive=True)
    name = f"{kind}-{uuid.uuid4().hex}.gz"
    return system.open_output_stream(f"{path}/{name}", compression=None), f"{folder}/{name}"


def write_archives(pages: DataFrame) -> DataFrame:
    """Write the pages as archives; return the captures: ``key, page_id, file, offset, length``.

    ``pages`` has ``page_id``, ``url`` and ``html``. Of pages with equal html
    the one with the greatest id holds it, the others refer to it. Null html
    counts as empty. Rows with a null id are left out; repeated rows are each
    written.
    """
    folder = new_run_folder(pages.sparkSession, "archives")
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).alias("html")).where("page_id is not null")
    html = html.withColumn("digest", F.sha1("html"))
    holders = saved(html.groupBy("digest").agg(F.count("*").alias("n"), F.max("page_id").alias("holder")), "payload_holders")
    held = join_groups(html, holders, "digest", "page_id")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, at = None, None, 0
        for part in slices(batches, "html"):
            rows = []
            for page_id, url, text, digest, holder in zip(*(part.column(c).to_pylist() for c in ("page_id", "url", "html", "digest", "holder"))):
                if out is None:
                    out, name = _opened(folder, "pages")
                bare = base64.b32encode(bytes.fromhex(digest)).decode()
                data = gzip.compress(record(page_id, url, text.encode(), bare, holder if holder != page_id else None, date), 3, mtime=0)
                out.write(data)
                rows.append((url_key(url), page_id, name, at, len(data)))
                at += len(data)
            yield _batch(rows, CAPTURE)
        if out is not None:
            out.close()

    return saved(held.mapInArrow(written, CAPTURE), "captures")


def write_index(captures: DataFrame) -> CaptureIndex:
    """Sort the captures into compressed blocks and write their sparse directory."""
    folder = new_run_folder(captures.sparkSession, "capture_index")

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, at, held = None, None, 0, []

        def block(rows: list[tuple]) -> tuple:
            nonlocal at
            data = gzip.compress("\n".join("\t".join(map(str, r)) for r in rows).encode(), mtime=0)
            out.write(data)
            at += len(data)
            return rows[0][0], rows[-1][0], name, at - len(data), len(data)

        for batch in batches:
            if out is None:
                out, name = _opened(folder, "blocks")
            held += zip(*(c.to_pylist() for c in batch.columns))
            entries = []
            while len(held) >= BLOCK:
                entries.append(block(held[:BLOCK]))
                del held[:BLOCK]
            yield _batch(entries, ENTRY)
        if held:
            yield _batch([block(held)], ENTRY)
        if out is not None:
            out.close()

    ordered = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    directory = f"{folder}/directory"
    ordered.mapInArrow(written, ENTRY).write.parquet(directory)
    return CaptureIndex(directory)


def look_up(index: CaptureIndex, urls: DataFrame) -> DataFrame:
    """The captures of each distinct ``url``, null included: ``key, page_id, file, offset, length``."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = FileSystem.from_uri(index.directory)
        directory = ds.dataset(path, filesystem=system, format="parquet", exclude_invalid_files=False)
        for batch in batches:
            keys = sorted(set(batch.column("key").to_pylist()))
            if not keys:
                continue
            near = directory.to_table(filter=(ds.field("last") >= keys[0]) & (ds.field("first") <= keys[-1])).to_pylist()
            near.sort(key=lambda e: (e["first"], e["last"]))
            firsts, lasts = [e["first"] for e in near], [e["last"] for e in near]
            wanted: dict[int, list[str]] = {}
            for key in keys:
                for n in range(bisect_left(lasts, key), bisect_right(firsts, key)):
                    wanted.setdefault(n, []).append(key)
            for n, inside in wanted.items():
                lines = [line.split("\t") for line in gzip.decompress(_range(near[n])).decode().split("\n")]
                starts, rows = [line[0] for line in lines], []
                for key in inside:
                    rows += lines[bisect_left(starts, key) : bisect_right(starts, key)]
                yield _batch([(key, int(page), file, int(at), int(size)) for key, page, file, at, size in rows], CAPTURE)

    key = F.udf(url_key, "string")
    keys = urls.select("url").distinct().select(key("url").alias("key")).distinct()
    return keys.repartitionByRange("key").sortWithinPartitions("key").mapInArrow(found, CAPTURE)


def _range(place: dict, held: dict | None = None) -> bytes:
    """The bytes at a place; open files are kept in ``held``."""
    held = {} if held is None else held
    if place["file"] not in held:
        for file in held.values():
            file.close()
        held.clear()
        system, path = FileSystem.from_uri(place["file"])
        held[place["file"]] = system.open_input_file(path)
    return held[place["file"]].read_at(place["length"], place["offset"])


def read_records(captures: DataFrame) -> DataFrame:
    """Read each capture's record: ``page_id, url, payload_bytes, payload_digest, record_type, refers_to, payload``."""
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict = {}
        number = lambda name: int(name.strip("<>").removeprefix(PAGE)) if name else None
        for batch in batches:
            for start in range(0, len(batch), 200):
                rows = []
                for place in batch.slice(start, 200).to_pylist():
                    r = parse(gzip.decompress(_range(place, held)))
                    digest, kind = r["warc-payload-digest"].removeprefix("sha1:"), r["warc-type"]
                    rows.append((number(r["warc-record-id"]), r["warc-target-uri"], r["payload_bytes"], digest, kind, number(r.get("warc-refers-to")), r["payload"].decode()))
                yield _batch(rows, schema)

    # Records of a file are read in order; a large file is read in several parts.
    part = F.floor(F.col("offset") / (16 << 20))
    return captures.repartition("file", part).sortWithinPartitions("file", "offset").mapInArrow(read, schema)
