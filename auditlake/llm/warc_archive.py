"""Web pages in WARC files with an index of their records.

Each task writes one archive, compressed record by record, and returns an index row for every record:
its archive, offset, length, address and digest. Selected records are read by their index rows alone:
sorted by offset, neighbouring records become one read. Pages whose payload another page holds as well
are written as revisit records, which refer to that page and carry no payload.
"""

from __future__ import annotations

import base64
import datetime as dt
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.llm.texts import slices
from auditlake.llm.work_tables import stored, work_folder

RANGE_BYTES = 8 << 20
GAP_BYTES = 64 << 10
TASK_BYTES = 32 << 20
PAGE_URN = "urn:page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = (
    "page_id long, url string, archive string, offset long, length long, payload_digest string, record_type string, refers_to long"
)
RECORDS = (
    "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload string"
)


def payload_digest(payload: bytes) -> str:
    """The SHA-1 digest in upper-case base32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _head(first_line: str, fields: dict[str, object]) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join([*lines, "", ""]).encode()


def write_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[bytes, str]:
    """A response record, or a revisit record without payload if it refers to another page; and the payload's digest."""
    digest = payload_digest(payload)
    revisit = refers_to is not None
    http = {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)}
    block = _head("HTTP/1.1 200 OK", http) + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{PAGE_URN}{page_id}>" if page_id is not None else f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url, safe="!#$%&'()*+,/:;=?@[]~") if url is not None else None,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Refers-To": f"<{PAGE_URN}{refers_to}>" if revisit else None,
        "WARC-Profile": REVISIT_PROFILE if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _head("WARC/1.1", fields) + block + b"\r\n\r\n", digest


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])


def _page_of(urn: str | None) -> int | None:
    number = (urn or "").strip("<>").removeprefix(PAGE_URN)
    return int(number) if number.lstrip("-").isdigit() else None


def read_record(record: bytes) -> tuple[int | None, str | None, int, str, str, int | None, str | None]:
    """The page a record holds, as a row of ``RECORDS``. A response's size and digest come from its payload."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page, refers_to = _page_of(fields["WARC-Record-ID"]), _page_of(fields.get("WARC-Refers-To"))
    common = page, fields.get("WARC-Target-URI")
    if fields["WARC-Type"] == "revisit":
        digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
        return *common, int(_fields(http)["Content-Length"]), digest, "revisit", refers_to, None
    return *common, len(payload), payload_digest(payload), "response", None, payload.decode()


def _with_originals(pages: DataFrame, least_bytes: int) -> DataFrame:
    """Add ``refers_to``: of pages with equal payloads, all but the one with the largest id refer to that one."""
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).withColumn("digest", F.sha1("html"))
    large = F.octet_length("html") >= least_bytes
    shared = pages.where(large).groupBy("digest").agg(F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1")
    found = pages.join(shared.select("digest", "latest"), "digest", "left")
    other = ~F.col("page_id").eqNullSafe(F.col("latest")) & large
    return found.select("page_id", "url", "html", F.when(other, F.col("latest")).alias("refers_to"))


def file_system(address: str) -> tuple[FileSystem, str]:
    """The file system and path of an address as Spark writes it."""
    address = re.sub(r"^s3[an]://", "s3://", address)
    address = re.sub(r"^file:/+", "/", address)
    return FileSystem.from_uri(address)


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: dt.datetime | None = None) -> DataFrame:
    """Write a record for each page into archives below ``folder`` and return their index, which is stored.

    ``folder`` is a path or address that every executor can write to. Payloads of at least
    ``least_bytes`` are written once. Null pages have an empty payload; rows with a null id get a random
    record id; repeated rows get a record each. An archive left by a failed task is in no index.
    """
    stamp = (date or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    names = [field.split()[0] for field in INDEX.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive = f"{folder}/{uuid.uuid4().hex}.warc.gz"
        store, path = file_system(archive)
        offset = 0
        with store.open_output_stream(path, compression=None) as out:
            for batch in slices(batches, "html"):
                rows = []
                for page in batch.to_pylist():
                    record, digest = write_record(page["page_id"], page["url"], page["html"].encode(), page["refers_to"], stamp)
                    packed = gzip.compress(record, compresslevel=1, mtime=0)
                    out.write(packed)
                    kind = "response" if page["refers_to"] is None else "revisit"
                    rows.append((page["page_id"], page["url"], archive, offset, len(packed), digest, kind, page["refers_to"]))
                    offset += len(packed)
                yield _batch(rows, INDEX, names)

    store, path = file_system(folder)
    store.create_dir(path, recursive=True)
    return stored(_with_originals(pages, least_bytes).mapInArrow(run, INDEX), "warc_index")


def _batch(rows: list[tuple], schema: str, names: list[str]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "string": pa.string()}
    types = [kinds[field.split()[1]] for field in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)


def coalesce_ranges(records: list[tuple[int, int]], gap: int = GAP_BYTES) -> Iterator[list[tuple[int, int]]]:
    """Group sorted (offset, length) records whose distance is at most ``gap`` bytes."""
    group: list[tuple[int, int]] = []
    for offset, length in records:
        if group and offset > sum(group[-1]) + gap:
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def read_records(selected: DataFrame) -> DataFrame:
    """The pages of the index rows in ``selected``, read with few large reads.

    Records of one archive that begin within the same ``RANGE_BYTES`` are read by one task. A revisit record has no payload.
    """
    near = F.floor(F.col("offset") / RANGE_BYTES)
    groups = selected.groupBy("archive", near.alias("near")).agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("records"))
    # The groups are small rows that stand for much data, so their own size must not decide on the tasks.
    total = selected.agg(F.sum("length")).first()[0] or 0
    groups = groups.repartition(total // TASK_BYTES + 1, "archive", "near")
    names = [field.split()[0] for field in RECORDS.split(", ")]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch.to_pylist():
                store, path = file_system(group["archive"])
                with store.open_input_file(path) as archive:
                    for records in coalesce_ranges([(r["offset"], r["length"]) for r in group["records"]]):
                        start = records[0][0]
                        data = archive.read_at(sum(records[-1]) - start, start)
                        rows = [read_record(gzip.decompress(data[at - start : at - start + size])) for at, size in records]
                        yield _batch(rows, RECORDS, names)

    return groups.select("archive", "records").mapInArrow(run, RECORDS)


def archive_and_read_back(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` in the work folder and read all records back."""
    folder = f"{work_folder(pages.sparkSession)}/warc-{uuid.uuid4().hex}"
    return read_records(write_archives(pages, folder, least_bytes))
