import hashlib
import io
import struct
import zipfile

import pytest

from dugout.llm import archive
from dugout.llm.archive import archive_pages, parse_record, warc_record, zip_members

LONG = "<p>" + "é" * 600 + "</p>"
# Made-up pages: equal payloads above and below the limit, nulls, repeats and odd addresses.
PAGES = [(1, "http://a.example/x y\r\nz", LONG), (2, "http://b.example/ü?q=1#t", LONG), (5, None, LONG),
         (3, "http://a.example", "short"), (4, "http://a.example", "short"), (6, "u", None), (7, "u", ""),
         (8, "u", "\r\n\r\n"), (None, "u", "no id"), (9, "u", "line\n" * 100_000), (9, "u", "line\n" * 100_000)]


def test_pages_come_back_from_their_archives(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    rows = archive_pages(pages).collect()
    assert len(rows) == len(PAGES)
    html = {i: (h or "").encode() for i, _, h in PAGES}
    for r in rows:
        body = html[r.page_id]
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert r.refers_to == (5 if r.page_id in (1, 2) else None)
        assert r.record_type == ("revisit" if r.refers_to else "response")
        assert r.payload == (None if r.refers_to else body)
    assert archive_pages(pages.where("false")).count() == 0


def test_directory_of_a_zip64_file_is_found(monkeypatch):
    file = io.BytesIO()
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 2)
    with zipfile.ZipFile(file, "w") as z:
        for i in range(5):
            z.writestr(f"stored/{i}", bytes([65 + i]) * 150)
        z.writestr("packed", b"x" * 500, zipfile.ZIP_DEFLATED)
        z.comment = b"a comment"
    data = file.getvalue()
    assert b"PK\6\6" in data
    members = zip_members(file, len(data))
    assert set(members) == {f"stored/{i}" for i in range(5)}
    for i in range(5):
        at = members[f"stored/{i}"]
        assert data[at.offset:at.offset + at.size] == bytes([65 + i]) * 150


def test_sizes_beyond_32_bits_come_from_the_extra_field():
    extra = struct.pack("<2H4s", 9, 4, b"skip") + struct.pack("<2H2Q", 1, 16, 5 << 32, 6 << 32)
    full = archive.FULL32
    assert archive._wide_fields(extra, full, 12, full) == [5 << 32, 12, 6 << 32]


def test_damage_is_noticed():
    record = warc_record("1", "u", b"payload", hashlib.sha1(b"payload").hexdigest(), None, "2020-01-01T00:00:00Z")
    assert parse_record(record)["payload"] == b"payload"
    with pytest.raises(ValueError, match="damaged"):
        parse_record(record.replace(b"\r\n\r\npayload", b"\r\n\r\npayl0ad"))
    with pytest.raises(ValueError, match="no ZIP"):
        zip_members(io.BytesIO(b"text"), 4)
