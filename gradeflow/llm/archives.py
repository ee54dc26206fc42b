"""Write pages to WARC archives in deterministic shards, and read them back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SHARD_BYTES = 64 << 20
ROLL_BYTES = 16 << 20
RANGES = 10_000
MANIFEST = "manifest.jsonl"
FILE_SCHEMA = "name string, temporary string, records long, bytes long, sha1 string"


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_name(page_id: int | None, payload_digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{payload_digest}')}>"


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; with ``refers_to`` a revisit, which leaves the payload out."""
    own = digest(payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url or "") or f"urn:page:{page_id}"
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_name(page_id, own),
        "WARC-Date": date,
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": f"sha1:{own}",
        "WARC-Block-Digest": f"sha1:{digest(block)}",
    }
    if page_id is not None:
        head["X-Page-ID"] = page_id
    if refers_to is not None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["WARC-Refers-To"] = record_name(refers_to, own)
        head["X-Refers-To-Page-ID"] = refers_to
    head |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return b"".join([b"WARC/1.1\r\n", *(f"{k}: {v}\r\n".encode() for k, v in head.items()), b"\r\n", block, b"\r\n\r\n"])


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(headers, block)`` of every record of an uncompressed stream."""
    while line := stream.readline():
        if line.strip() != b"WARC/1.1":
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        head = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            head[name] = value
        block = stream.read(int(head["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {head.get('WARC-Record-ID')} is cut short")
        yield head, block


def _writer(folder: str, roll_bytes: int, date: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        shard, number, out, refers, page = None, 0, None, {}, None

        def close() -> pa.RecordBatch:
            out["stream"].close()
            row = [out["name"], out["temporary"], out["records"], out["bytes"], out["sha1"].hexdigest()]
            return pa.RecordBatch.from_arrays([pa.array([x]) for x in row], ["name", "temporary", "records", "bytes", "sha1"])

        for batch in batches:
            for row in batch.to_pylist():
                if row["page_id"] != page or row["shard"] != shard:
                    refers, page = {}, row["page_id"]
                if row["refers_to"] is not None:
                    refers[row["digest"]] = row["refers_to"]
                    continue
                if out and (row["shard"] != shard or out["bytes"] >= roll_bytes):
                    yield close()
                    out = None
                if row["shard"] != shard:
                    shard, number = row["shard"], 0
                if not out:
                    name = f"pages-{shard:05d}-{number:05d}.warc.gz"
                    temporary = f"_temporary/{name}.{uuid.uuid4().hex}"
                    out = {"name": name, "temporary": temporary, "records": 0, "bytes": 0, "sha1": hashlib.sha1()}
                    out["stream"] = store.open_output_stream(f"{root}/{temporary}", compression=None)
                    number += 1
                data = gzip.compress(record(page, row["url"], row["html"] or b"", refers.get(row["digest"]), date), mtime=0)
                out["stream"].write(data)
                out["sha1"].update(data)
                out["bytes"] += len(data)
                out["records"] += 1
        if out:
            yield close()

    return run


def write_archives(pages: DataFrame, folder: str, date: str = "2000-01-01T00:00:00Z", revisit_bytes: int = 0, roll_bytes: int = ROLL_BYTES) -> None:
    """Write one record per row of ``pages(page_id, url, html)`` to a new ``folder``.

    Records are sorted by ``page_id`` over the shards. Of equal payloads of at
    least ``revisit_bytes`` bytes, that of the smallest ``page_id`` is stored and
    the others refer to it. Files roll at ``roll_bytes`` compressed bytes. Equal
    input gives equal files: shard limits come from exact byte counts, and names,
    ids and dates from the data and arguments.

    Tasks write under temporary names. Files of the attempts that Spark accepted
    are then renamed, and the manifest that lists them is written last, so a
    folder without it is incomplete. ``folder`` must be a path or URI that every
    executor reaches through ``pyarrow.fs``.

    A null ``html`` is an empty payload. A row with a null ``page_id`` is always
    stored in full. Rows that repeat the smallest ``page_id`` of a payload are all
    stored. Other columns are ignored; no rows give an empty manifest.
    """
    spark = pages.sparkSession
    store, root = fs.FileSystem.from_uri(folder)
    if store.get_file_info(root).type != fs.FileType.NotFound:
        raise FileExistsError(folder)
    store.create_dir(f"{root}/_temporary")
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), F.col("html").cast("binary").alias("html")
    ).withColumn("digest", F.sha1(F.coalesce("html", F.lit(b""))))

    # Shards are ranges of ids with about equal bytes; at most RANGES counts are read here.
    low, high = rows.agg(F.min("page_id"), F.max("page_id")).first()
    width = (high - low) // RANGES + 1 if low is not None else 1
    part = F.coalesce(F.floor((F.col("page_id") - F.lit(low or 0)) / width), F.lit(0)).cast("long")
    size = F.coalesce(F.length("html"), F.lit(0)) + 500
    limits, filled = [], 0
    for number, held in rows.groupBy(part.alias("part")).agg(F.sum(size)).orderBy("part").collect():
        limits.append((number, filled // SHARD_BYTES))
        filled += held
    shards = F.broadcast(spark.createDataFrame(limits, "part long, shard int"))

    keyed = rows.filter(F.coalesce(F.length("html"), F.lit(0)) >= revisit_bytes).select("page_id", "digest")
    first = keyed.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last")).filter("refers_to < last")
    revisits = keyed.join(first.drop("last"), "digest").filter("page_id > refers_to").distinct()
    # A revisit's mark travels as a row of its own just before its page.
    marks = revisits.select("page_id", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("html"), "digest", "refers_to")
    both = rows.withColumn("refers_to", F.lit(None).cast("long")).unionByName(marks).withColumn("part", part).join(shards, "part").drop("part")
    placed = both.repartitionByRange(max(1, filled // SHARD_BYTES + 1), "shard").sortWithinPartitions(
        "shard", "page_id", F.col("refers_to").isNull(), "digest", "url"
    )
    files = placed.mapInArrow(_writer(folder, roll_bytes, date), FILE_SCHEMA).collect()  # one row per file

    lines = []
    for file in sorted(files, key=lambda f: f["name"]):
        store.move(f"{root}/{file['temporary']}", f"{root}/{file['name']}")
        lines.append(json.dumps({k: v for k, v in file.asDict().items() if k != "temporary"}) + "\n")
    store.delete_dir(f"{root}/_temporary")  # made above; holds what failed attempts left
    with store.open_output_stream(f"{root}/{MANIFEST}") as out:
        out.write("".join(lines).encode())


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def pack(rows):
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for content in batch.column(0):
            rows, size = [], 0
            for head, block in parse_records(gzip.open(io.BytesIO(content.as_buffer()))):
                http, _, payload = block.partition(b"\r\n\r\n")
                stated = head["WARC-Payload-Digest"].removeprefix("sha1:")
                kind, page, refers = head["WARC-Type"], head.get("X-Page-ID"), head.get("X-Refers-To-Page-ID")
                length = int(re.search(rb"Content-Length: (\d+)", http)[1])
                if kind == "response" and (digest(payload), len(payload)) != (stated, length):
                    raise ValueError(f"record {head['WARC-Record-ID']} does not match its digest")
                rows.append((page and int(page), head["WARC-Target-URI"], kind, refers and int(refers), length, stated, payload if kind == "response" else None))
                size += len(payload)
                if size >= 8 << 20:
                    yield pack(rows)
                    rows, size = [], 0
            if rows:
                yield pack(rows)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Records of a folder that :func:`write_archives` completed.

    Returns ``page_id``, ``url``, ``record_type``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` and ``payload`` (null for revisits).
    Every stored payload is checked against its digest.
    """
    schema = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"
    if not spark.read.text(f"{folder}/{MANIFEST}").limit(1).count():
        return spark.createDataFrame([], schema)
    return spark.read.format("binaryFile").load(f"{folder}/*.warc.gz").select("content").mapInArrow(_reader, schema)
