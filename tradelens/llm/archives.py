"""Web archives (WARC 1.1) written in deterministic shards, and read back.

Records are ordered by id and dealt into shards by a histogram of the ids, so the same rows always give
the same files. A shard's files roll over at a compressed size. A file is written under a
temporary name and renamed when complete; readers see only files that the manifest lists,
and Spark commits the manifest after all of them.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradelens.llm.storage import shuffles_freed

#: Steps of the histogram that deals ids into shards.
HISTOGRAM_STEPS = 1 << 16
_DATE = "1970-01-01T00:00:00Z"
_MANIFEST = "file string, shard long, records long, bytes long, sha1 string"


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), "/" + uri[5:].lstrip("/")
    return fs.FileSystem.from_uri(uri) if "://" in uri else (fs.LocalFileSystem(), uri)


def write_archives(pages: DataFrame, folder: str, shard_records: int = 2000, file_bytes: int = 64 << 20,
                   revisit_bytes: int = 0, id_column: str = "page_id", url_column: str = "url",
                   payload_column: str = "html") -> DataFrame:
    """Write one record for each row into the new ``folder`` and return the manifest.

    Of rows with equal payloads of ``revisit_bytes`` or more, the one with the smallest id
    is a response and the others revisit it. Null payloads are empty and null urls are left out.
    Repeated rows with the smallest id are all responses; a null id sorts last. Other
    columns are ignored. An empty table gives an empty manifest.
    """
    payload = F.encode(F.coalesce(F.col(payload_column), F.lit("")), "UTF-8")
    rows = pages.select(F.col(id_column).cast("long").alias("id"), F.col(url_column).alias("url"), payload.alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    copies = (rows.where(F.octet_length("payload") >= revisit_bytes).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies"))
    low, high, total = rows.agg(F.min("id"), F.max("id"), F.count("*")).first()
    width = 1 if low is None else (high - low) // HISTOGRAM_STEPS + 1
    step = F.coalesce(F.floor((F.col("id") - F.lit(low or 0)) / width), -1 - F.pmod(F.xxhash64("digest", "url"), F.lit(total // shard_records + 1)))
    rows = rows.withColumn("step", step.cast("long"))
    steps = rows.groupBy("step").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("step").rowsBetween(Window.unboundedPreceding, -1))
    shards = steps.select("step", F.floor(F.coalesce(before, F.lit(0)) / shard_records).alias("shard"))
    # a row without a payload announces that the next one, with its id and digest, is a revisit
    announced = (rows.select("id", "url", "digest", "step").join(copies, "digest").where(~F.col("id").eqNullSafe(F.col("first")))
                 .select("step", "id", "url", "digest", F.lit(None).cast("binary").alias("payload"), F.col("first").alias("refers_to")).distinct())
    ordered = (rows.select("step", "id", "url", "digest", "payload", F.lit(None).cast("long").alias("refers_to")).union(announced)
               .join(F.broadcast(shards), "step").drop("step")
               .repartition(max(1, total // shard_records), "shard")
               .sortWithinPartitions("shard", F.col("id").asc_nulls_last(), "digest", "url", F.col("refers_to").asc_nulls_last()))
    manifest = f"{folder.rstrip('/')}/manifest"
    with shuffles_freed(pages.sparkSession):
        ordered.mapInArrow(_writer(folder.rstrip("/"), file_bytes), _MANIFEST).write.parquet(manifest)
    return pages.sparkSession.read.schema(_MANIFEST).parquet(manifest)


def record(page: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member of its own; digests and lengths are made from the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block += payload if refers_to is None else b""
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:x-page:{'' if page is None else page}>",
        "WARC-Date": _DATE,
        "WARC-Target-URI": None if url is None else url.translate({10: "%0A", 13: "%0D"}),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{base64.b32encode(hashlib.sha1(block).digest()).decode()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields["WARC-Refers-To"] = f"<urn:x-page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def _writer(folder: str, file_bytes: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder)
        system.create_dir(root, recursive=True)
        out, done, announced = None, [], None

        def close():
            out["to"].close()
            name = f"{out['shard']:08d}-{out['part']:04d}.warc.gz"
            system.move(out["temporary"], f"{root}/{name}")
            done.append((name, out["shard"], out["records"], out["bytes"], out["sha1"].hexdigest()))

        for batch in batches:
            for row in range(len(batch)):
                page, url, digest, payload, refers_to, shard = (batch.column(i)[row].as_py() for i in range(6))
                if payload is None:
                    announced = (page, url, digest, refers_to)
                    continue
                refers_to = announced[3] if announced and announced[:3] == (page, url, digest) else None
                if out and (out["shard"] != shard or out["bytes"] >= file_bytes):
                    close()
                    out = {"shard": shard, "part": out["part"] + 1 if out["shard"] == shard else 0}
                if not out or "to" not in out:
                    temporary = f"{root}/.{uuid.uuid4().hex}.tmp"
                    out = {"part": 0, "shard": shard} | (out or {}) | {
                        "temporary": temporary, "to": system.open_output_stream(temporary, compression=None),
                        "records": 0, "bytes": 0, "sha1": hashlib.sha1()}
                data = record(page, url, payload, refers_to)
                out["to"].write(data)
                out["sha1"].update(data)
                out["bytes"] += len(data)
                out["records"] += 1
        if out:
            close()
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, type=t) for x, t in zip(zip(*done, strict=True), _MANIFEST_TYPES, strict=True)] if done
            else [pa.array([], type=t) for t in _MANIFEST_TYPES], [f.split()[0] for f in _MANIFEST.split(", ")])

    return write


_MANIFEST_TYPES = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.string()]
_RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"


def read_archives(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """The records of all files that the manifest in ``folder`` lists.

    A revisit has no payload of its own; its length and digest are those of the payload it
    refers to. A response whose payload does not match its digest raises an error, as does a damaged file.
    """
    manifest = spark.read.schema(_MANIFEST).parquet(f"{folder.rstrip('/')}/manifest")
    files = max(1, manifest.count())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _open(folder.rstrip("/"))
        for batch in batches:
            for name in batch.column("file").to_pylist():
                rows, size = [], 0
                for found in _records(system, f"{root}/{name}"):
                    rows.append(found if payloads else found | {"payload": None})
                    size += len(found["payload"] or b"")
                    if size >= 8 << 20 or len(rows) >= 5000:
                        yield _batch(rows)
                        rows, size = [], 0
                if rows:
                    yield _batch(rows)

    return manifest.select("file").repartition(files).mapInArrow(read, _RECORDS)


def _batch(rows: list[dict]) -> pa.RecordBatch:
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    names = [f.split()[0] for f in _RECORDS.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], type=t) for n, t in zip(names, types, strict=True)], names)


def _records(system: fs.FileSystem, path: str) -> Iterator[dict]:
    with system.open_input_stream(path, compression=None) as source:
        member, parts, data = zlib.decompressobj(31), [], b""
        while data or (data := source.read(1 << 20)):
            parts.append(member.decompress(data))
            data = member.unused_data
            if member.eof:
                yield parse_record(b"".join(parts))
                member, parts = zlib.decompressobj(31), []
        if parts:
            raise ValueError(f"{path} ends within a record")


def parse_record(data: bytes) -> dict:
    """A record's fields, its payload checked against the digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    revisit = fields["WARC-Type"] == "revisit"
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its digest")
    number = lambda name: int(x) if (x := fields.get(name, "").strip("<>").removeprefix("urn:x-page:")) else None
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
            "refers_to": number("WARC-Refers-To"), "payload_bytes": int(http.decode().rsplit("Content-Length: ", 1)[1]),
            "payload_digest": digest, "payload": None if revisit else payload}
