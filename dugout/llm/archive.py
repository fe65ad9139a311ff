"""Web archives: WARC records in ZIP packages, written by Spark tasks and range-read in place.

A package holds ``archive/data.warc.gz``, one gzip member for each record, and
``indexes/index.cdx``, one line for each record with its offset and length.
Both are stored uncompressed in the ZIP file, so a record is read by seeking
to it, without extracting anything.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import struct
import uuid
import zipfile
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dugout.llm.common import stored
from dugout.session import scratch_path

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE = "urn:page:"
CAPTURE = ("page_id string, url string, record_type string, refers_to string, "
           "payload_bytes long, payload_digest string, payload binary")

# ZIP structures: signature, fixed part, as the file format defines them.
END = struct.Struct("<4s4H2LH")
END64_AT = struct.Struct("<4sLQL")
END64 = struct.Struct("<4sQ2H2L4Q")
ENTRY = struct.Struct("<4s6H3L5H2L")
LOCAL = struct.Struct("<4s5H3L2H")
FULL16, FULL32 = 0xFFFF, 0xFFFFFFFF


class Member(NamedTuple):
    """A stored member of a ZIP file: where its bytes begin, and how many there are."""

    offset: int
    size: int


def _at(file: BinaryIO, offset: int, size: int) -> bytes:
    file.seek(offset)
    data = file.read(size)
    if len(data) != size:
        raise ValueError(f"the archive ends within {size} bytes at {offset}")
    return data


def zip_members(file: BinaryIO, size: int) -> dict[str, Member]:
    """The stored members of a ZIP file, from its central directory (ZIP64 included)."""
    tail = _at(file, max(0, size - END.size - FULL16), min(size, END.size + FULL16))
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no ZIP directory at the end of the file")
    _, _, _, _, count, length, start, _ = END.unpack_from(tail, end)
    at64 = size - len(tail) + end - END64_AT.size
    if at64 >= 0 and (locator := _at(file, at64, END64_AT.size)).startswith(b"PK\6\7"):
        *_, count, length, start = END64.unpack(_at(file, END64_AT.unpack(locator)[2], END64.size))
    directory, at, members = _at(file, start, length), 0, {}
    for _ in range(count):
        entry = ENTRY.unpack_from(directory, at)
        method, packed, plain, offset = entry[4], entry[8], entry[9], entry[16]
        name_size, extra_size, note_size = entry[10:13]
        name_at = at + ENTRY.size
        extra = directory[name_at + name_size:name_at + name_size + extra_size]
        if FULL32 in (packed, plain, offset):
            plain, packed, offset = _wide_fields(extra, plain, packed, offset)
        if method == zipfile.ZIP_STORED:
            local = LOCAL.unpack(_at(file, offset, LOCAL.size))
            members[directory[name_at:name_at + name_size].decode()] = Member(
                offset + LOCAL.size + local[9] + local[10], packed)
        at = name_at + name_size + extra_size + note_size
    return members


def _wide_fields(extra: bytes, *fields: int) -> list[int]:
    """Replace fields that are full by the 64-bit values of the ZIP64 extra field, in their order."""
    at = 0
    while at + 4 <= len(extra):
        kind, length = struct.unpack_from("<2H", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{sum(f == FULL32 for f in fields)}Q", extra, at + 4))
            return [next(wide) if f == FULL32 else f for f in fields]
        at += 4 + length
    raise ValueError("a ZIP64 entry lacks its extra field")


def warc_record(page_id: str, url: str | None, payload: bytes, digest: str, refers_to: str | None,
                date: str) -> bytes:
    """One record: a response with its payload, or a revisit that names the response's page."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to else http + payload
    head = {"WARC-Type": "revisit" if refers_to else "response",
            "WARC-Record-ID": f"<{PAGE}{quote(page_id)}>", "WARC-Date": date,
            "WARC-Target-URI": quote(url or "", safe="%:/?#[]@!$&'()*+,;=~"),
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode()}
    if refers_to:
        head |= {"WARC-Refers-To": f"<{PAGE}{quote(refers_to)}>", "WARC-Profile": REVISIT}
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": str(len(block))}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def _write(batches: Iterator[pa.RecordBatch], root: str, date: str) -> Iterator[pa.RecordBatch]:
    """Write a task's pages as one package.  A task that runs again writes another one,
    and only packages that a successful task names are ever read."""
    store, folder = fs.FileSystem.from_uri(root)
    path, index = f"{folder}/{uuid.uuid4().hex}.zip", []
    first = next((b for b in batches if b.num_rows), None)
    if first is None:
        return
    store.create_dir(folder)
    with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
        with package.open(DATA, "w", force_zip64=True) as data:
            at = 0
            for batch in (b for part in ([first], batches) for b in part):
                for page, url, html, digest, refers_to in zip(*batch.columns, strict=True):
                    record = gzip.compress(warc_record(
                        page.as_py(), url.as_py(), html.as_py().encode(), digest.as_py(),
                        refers_to.as_py(), date), mtime=0)
                    data.write(record)
                    index.append(f"{at} {len(record)}")
                    at += len(record)
        package.writestr(INDEX, "\n".join(index))
    yield pa.record_batch([[path], [len(index)]], ["path", "records"])


def write_archives(pages: DataFrame, root: str, id_col: str = "page_id", url_col: str = "url",
                   html_col: str = "html", least: int = 1000,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for each page into packages below ``root``; return their ``path, records``.

    Of pages with equal payloads of at least ``least`` bytes the one with the
    largest id is stored in full and the others as revisits of it; rows that
    repeat that id are stored in full, too.  A null page counts as empty.
    ``date`` is the records' capture date.
    """
    html = F.coalesce(pages[html_col], F.lit(""))
    pages = pages.select(pages[id_col].alias("_id"), pages[url_col].cast("string").alias("url"),
                         html.alias("html"), F.sha1(html.cast("binary")).alias("digest"))
    copied = (pages.where(F.octet_length("html") >= least).groupBy("digest")
              .agg(F.max("_id").alias("_kept"), F.count(F.lit(1)).alias("_n")).where("_n > 1"))
    refers_to = F.when(~F.col("_id").eqNullSafe(F.col("_kept")), F.col("_kept").cast("string"))
    records = (pages.join(copied, "digest", "left")
               .select(F.coalesce(F.col("_id").cast("string"), F.lit("")).alias("page_id"), "url", "html",
                       "digest", refers_to.alias("refers_to")))
    return stored(records.mapInArrow(lambda it: _write(it, root, date), "path string, records long"))


def _ranges(batches: Iterator[pa.RecordBatch], root: str, span: int) -> Iterator[pa.RecordBatch]:
    """Runs of records of about ``span`` bytes, from each package's index."""
    store, _ = fs.FileSystem.from_uri(root)
    for batch in batches:
        for path in batch["path"].to_pylist():
            with store.open_input_file(path) as file:
                members = zip_members(file, file.size())
                index, base = members[INDEX], members[DATA].offset
                runs, sizes, start = [], [], 0
                for line in _at(file, index.offset, index.size).split(b"\n"):
                    at, length = map(int, line.split())
                    if sizes and at + length - start > span:
                        runs.append((base + start, sizes))
                        sizes, start = [], at
                    sizes.append(length)
                runs.append((base + start, sizes))
            yield pa.record_batch([[path] * len(runs), *zip(*runs, strict=True)], ["path", "at", "sizes"])


def parse_record(record: bytes) -> dict:
    """The fields of ``CAPTURE`` from one WARC record; a response's payload is checked."""
    head, _, rest = record.partition(b"\r\n\r\n")
    version, *lines = head.decode().split("\r\n")
    fields = dict(line.split(": ", 1) if ": " in line else (line.rstrip(":"), "") for line in lines)
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    length = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.startswith(b"Content-Length:"))
    digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:")).hex()
    response = fields["WARC-Type"] == "response"
    if response and (len(payload), hashlib.sha1(payload).hexdigest()) != (length, digest):
        raise ValueError(f"damaged payload in {fields['WARC-Record-ID']}")
    return {"page_id": _page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"], "refers_to": _page(fields.get("WARC-Refers-To")),
            "payload_bytes": length, "payload_digest": digest, "payload": payload if response else None}


def _page(record_id: str | None) -> str | None:
    return unquote(record_id[1:-1].removeprefix(PAGE)) or None if record_id else None


def _read(batches: Iterator[pa.RecordBatch], root: str) -> Iterator[pa.RecordBatch]:
    store, _ = fs.FileSystem.from_uri(root)
    for batch in batches:
        for run in batch.to_pylist():
            with store.open_input_file(run["path"]) as file:
                data, at, rows = memoryview(_at(file, run["at"], sum(run["sizes"]))), 0, []
            for size in run["sizes"]:
                rows.append(parse_record(gzip.decompress(data[at:at + size])))
                at += size
            yield pa.RecordBatch.from_pylist(rows, CAPTURE_FIELDS)


CAPTURE_FIELDS = pa.schema([("page_id", pa.string()), ("url", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.string()), ("payload_bytes", pa.int64()),
                            ("payload_digest", pa.string()), ("payload", pa.binary())])


def read_archives(packages: DataFrame, root: str, span: int = 4 << 20) -> DataFrame:
    """Every record of the packages in ``path``, one row each (see ``CAPTURE``).

    Each package's directory and index are read first; the records are then
    read in runs of about ``span`` bytes, which Spark spreads over all tasks.
    """
    runs = packages.select("path").mapInArrow(
        lambda it: _ranges(it, root, span), "path string, at long, sizes array<long>")
    tasks = 4 * packages.sparkSession.sparkContext.defaultParallelism
    return (runs.repartition(tasks, "path", "at")
            .mapInArrow(lambda it: _read(it, root), CAPTURE))


def archive_pages(pages: DataFrame, id_col: str = "page_id") -> DataFrame:
    """Write ``pages`` as archives in the shared checkpoint folder and read them back."""
    root = scratch_path(pages.sparkSession, "archives")
    root = root if "://" in root or root.startswith("file:") else f"file://{root}"
    read = read_archives(write_archives(pages, root, id_col), root)
    kind = dict(pages.dtypes)[id_col]
    return (read.withColumn("page_id", F.col("page_id").cast(kind))
            .withColumn("refers_to", F.col("refers_to").cast(kind)))
