"""Web archives (WARC): written with one gzip member per record, read in parallel byte ranges.

A reading task scans its range for the gzip magic number, accepts a place only if a
record header decodes there, and owns the records that start inside the range.  Files of
any size are therefore read by many tasks, whoever wrote them.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainbook.llm.tables import scratch_path, settled

MAGIC = b"\x1f\x8b\x08"
BREAK = b"\r\n"
# Bytes read at once, and bytes of an archive that one task reads.
CHUNK, RANGE = 1 << 20, 1 << 24
PAGE = "urn:x-page:"

_RECORD = "path string, offset long, record_type string, record_id string, target_uri string, refers_to string, payload_digest string, payload_bytes long, payload binary"


def digest(payload: bytes) -> str:
    """The bare base32 SHA-1 that archives use to name a payload."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id, url: str | None, payload: bytes, refers_to, date: str) -> bytes:
    """One record as a gzip member; with ``refers_to``, a revisit that leaves the payload out."""
    http = [b"HTTP/1.1 200 OK", b"Content-Type: text/html; charset=utf-8", b"Content-Length: %d" % len(payload)]
    body = BREAK.join([*http, b"", b"" if refers_to is not None else payload])
    # Control characters and blanks in an address would end its header line.
    address = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<{PAGE}{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": address,
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(body)),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<{PAGE}{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    member = zlib.compressobj(6, zlib.DEFLATED, 31)
    return member.compress(b"WARC/1.1\r\n" + head.encode() + BREAK + body + BREAK * 2) + member.flush()


def written_archives(pages: DataFrame, least_revisit: int = 0, date: datetime | None = None) -> DataFrame:
    """Writes a record for every row of ``pages`` (``page_id``, ``url``, ``html``) and returns the files' ``(path, size)``.

    Of equal payloads of at least ``least_revisit`` bytes, the one with the smallest
    ``page_id`` is stored and the others refer to it.  Rows that repeat this id are all
    stored, and so are payloads that have no id at all.  NULL html is an empty payload.
    Only files in the returned table are complete: a task that was repeated may
    have left others.  Other columns are ignored.
    """
    folder = scratch_path(pages.sparkSession, "warc")
    moment = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    key = F.unhex(F.sha1(payload))
    first = (
        pages.where(F.octet_length(payload) >= least_revisit)
        .groupBy(key.alias("key"))
        .agg(F.min(F.col("page_id").cast("long")).alias("first"), F.count("*").alias("n"))
        .where("n > 1 and first is not null")
        .select("key", "first")
    )
    # Written first, so that its true size decides how it is joined.
    first = settled(first, "first")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), key.alias("key")).join(first, "key", "left")
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target, path, size = None, None, 0
        for batch in batches:
            if target is None and len(batch):
                system, root = FileSystem.from_uri(folder)
                system.create_dir(root)
                path = f"{uuid.uuid4().hex}.warc.gz"
                target = system.open_output_stream(f"{root}/{path}", compression=None)
            for page_id, url, payload, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                data = record(page_id, url, payload, first, moment)
                target.write(data)
                size += len(data)
        if target is not None:
            target.close()
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{path}"]), pa.array([size])], ["path", "size"])

    files = rows.select("page_id", "url", "payload", refers_to.alias("first")).mapInArrow(write, "path string, size long")
    return settled(files, "archives")


def archives_in(spark: SparkSession, folder: str) -> DataFrame:
    """``(path, size)`` of the archives in ``folder``, for reading."""
    system, root = FileSystem.from_uri(folder)
    scheme = folder[: len(folder) - len(root)] if folder.endswith(root) else ""
    found = [f for f in system.get_file_info(FileSelector(root)) if f.type == FileType.File and f.path.endswith(".warc.gz")]
    return spark.createDataFrame([(scheme + f.path, f.size) for f in found], "path string, size long")


def next_record(source, at: int, end: int) -> int | None:
    """Where the first record that starts in ``[at, end)`` begins."""
    while at < end:
        source.seek(at)
        chunk = source.read(CHUNK)
        k = chunk.find(MAGIC)
        while 0 <= k < end - at:
            source.seek(at + k)
            try:
                if zlib.decompressobj(31).decompress(source.read(4096), 16).startswith(b"WARC/1."):
                    return at + k
            except zlib.error:
                pass  # These bytes only look like a member.
            k = chunk.find(MAGIC, k + 1)
        if len(chunk) < CHUNK:
            return None
        at += len(chunk) - len(MAGIC) + 1
    return None


def member(source, at: int) -> tuple[bytes, int]:
    """The content of the gzip member at ``at`` and its compressed size."""
    source.seek(at)
    stream, parts, used = zlib.decompressobj(31), [], 0
    while not stream.eof:
        data = source.read(min(CHUNK, 1 << 16 if not parts else CHUNK))
        if not data:
            raise zlib.error("the member is cut off")
        parts.append(stream.decompress(data))
        used += len(data) - len(stream.unused_data)
    return b"".join(parts), used


def parsed(content: bytes) -> dict:
    """The fields of a record and its payload."""
    head, _, body = content.partition(BREAK * 2)
    fields = dict(re.findall(r"(?m)^([\w-]+):[ \t]*(.*?)\r?$", head.decode("utf-8", "replace")))
    fields = {name.lower(): value for name, value in fields.items()}
    body = body[: int(fields.get("content-length", len(body)))]
    payload, size = body, None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = body.partition(BREAK * 2)
        length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
        size = int(length[1]) if length else None
    kind = fields.get("warc-type")
    revisit = kind == "revisit"
    return {
        "record_type": kind,
        "record_id": fields.get("warc-record-id", "").strip("<>"),
        "target_uri": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") if revisit else digest(payload),
        "payload_bytes": size if revisit else len(payload),
        "payload": None if revisit else payload,
    }


def read_archives(files: DataFrame, payloads: bool = True, range_bytes: int = RANGE) -> DataFrame:
    """One row for each record in ``files`` (``path``, ``size``).

    ``payload_digest`` and ``payload_bytes`` describe the full payload, also for revisits,
    whose own ``payload`` is NULL.  A damaged record gives a row with its place and a NULL
    ``record_type``.  Without ``payloads`` that column is left out.
    """
    wanted = [c.split()[0] for c in _RECORD.split(", ") if payloads or not c.startswith("payload binary")]
    schema = ", ".join(c for c in _RECORD.split(", ") if c.split()[0] in wanted)
    starts = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))
    ranges = files.where("size > 0").select("path", "size", F.explode(starts).alias("start"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                system, name = FileSystem.from_uri(path)
                end, rows, held = min(size, start + range_bytes), [], 0
                with system.open_input_file(name) as source:
                    at = next_record(source, start, end)
                    while at is not None:
                        try:
                            content, used = member(source, at)
                            row = parsed(content)
                        except (zlib.error, ValueError):
                            used, row = 1, dict.fromkeys(wanted)
                        rows.append({**row, "path": path, "offset": at})
                        held += row["payload_bytes"] or 0
                        if held > CHUNK:
                            yield _table(rows, wanted, schema)
                            rows, held = [], 0
                        at = next_record(source, at + used, end)
                yield _table(rows, wanted, schema)

    tasks = max(1, ranges.count())
    return ranges.repartition(tasks, "path", "start").mapInArrow(read, schema)


def _table(rows: list[dict], wanted: list[str], schema: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    types = [kinds[c.split()[1]] for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in zip(wanted, types, strict=True)], wanted)
