"""Write records to sharded WARC archives, and read them back.

The records are put in the order of their key and cut into shards of about the
same size.  A task writes whole shards, starts a new file when the current one
has reached its compressed size, and makes all lengths and digests anew.  A
file is written under a temporary name and renamed when it is complete, so a
task that runs again replaces it by the same bytes.  The manifest, written
last, names the files that belong to the archive; readers open no others.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aerolens.llm.ordering import in_order

MANIFEST = "file string, shard long, records long, bytes long, sha1 string"
FIELDS = ("key long, record_type string, target_uri string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary")
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def plan_revisits(payloads: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Decide which records repeat the payload of another.

    ``payloads`` has ``key``, ``digest`` and ``size``.  Of the records with
    equal payloads of at least ``least_bytes``, the one with the largest key
    keeps the payload; ``refers_to`` of the others names it.  It is null for
    every record that keeps its own, and for payloads that no named record has.
    Returns one row per ``key`` and ``digest``, with the ``size`` of all its records.
    """
    kept = payloads.where(F.col("size") >= least_bytes).groupBy("digest").agg(
        F.max("key").alias("kept"), F.count("*").alias("copies")).where("copies > 1")
    return payloads.groupBy("key", "digest").agg(F.sum("size").alias("size")).join(kept, "digest", "left").select(
        "key", "digest", "size", F.when(~F.col("kept").eqNullSafe(F.col("key")), F.col("kept")).alias("refers_to"))


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _record(key: int | None, uri: str | None, refers_to: int | None, payload: bytes, date: str) -> bytes:
    """One WARC record, without its payload if that is kept elsewhere."""
    name = "null" if key is None else key
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    uri = None if uri is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", uri)
    head = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:record:{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Refers-To": None if refers_to is None else f"<urn:record:{refers_to}>",
        "WARC-Profile": None if refers_to is None else PROFILE,
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


class _Archive:
    """A file that is being written."""

    def __init__(self, folder: str, shard: int, number: int) -> None:
        self.store, self.folder = fs.FileSystem.from_uri(folder)
        self.shard, self.name = shard, f"shard-{shard:08d}-{number:04d}.warc.gz"
        self.temporary = f"{self.folder}/_{self.name}.{uuid.uuid4().hex}"
        self.out = self.store.open_output_stream(self.temporary, compression=None)
        self.records, self.bytes, self.sha1 = 0, 0, hashlib.sha1()

    def add(self, record: bytes) -> None:
        member = gzip.compress(record, 6, mtime=0)
        self.out.write(member)
        self.sha1.update(member)
        self.records, self.bytes = self.records + 1, self.bytes + len(member)

    def commit(self) -> pa.RecordBatch:
        self.out.close()
        self.store.move(self.temporary, f"{self.folder}/{self.name}")
        return pa.record_batch({"file": [self.name], "shard": [self.shard], "records": [self.records],
                                "bytes": [self.bytes], "sha1": [self.sha1.hexdigest()]})


def write_archives(records: DataFrame, revisits: DataFrame, folder: str, date: str,
                   shard_bytes: int = 1 << 25, file_bytes: int = 1 << 23) -> None:
    """Write ``records`` (``key``, ``uri``, ``payload``) to a new ``folder``.

    ``folder`` is a URI that tasks can write to, such as ``hdfs://``, ``s3://``
    or a shared ``file://`` folder.  ``revisits`` comes from ``plan_revisits``.
    A null payload is written as an empty one and a null URI is left out.  Every
    row gives one record, also where a key repeats; rows without a key stand
    first.  The same records give the same files, however many tasks write them.
    An empty table gives a manifest without files.

    Payloads are moved once.  The first key of each shard, one number for every
    ``shard_bytes``, tells a task where a record belongs, and the plan travels
    beside the records to the same place.
    """
    spark = records.sparkSession
    sizes = revisits.where("key IS NOT NULL").groupBy("key").agg(F.sum("size").alias("size"))
    starts = in_order(sizes, "key", "size").groupBy(F.floor(F.col("before") / shard_bytes)).agg(
        F.min("key").alias("key")).toArrow()["key"].to_numpy()
    starts = np.sort(starts)[1:]
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].fill_null(np.iinfo(np.int64).min).to_numpy()
            shard = np.searchsorted(starts, keys, side="right").astype(np.int64)
            yield pa.record_batch([pa.array(shard), *batch.columns], ["shard", *batch.schema.names])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archive, number, refers_to = None, 0, None
        for batch in batches:
            for shard, key, _, planned, target, uri, payload in zip(*batch.columns, strict=True):
                if planned.as_py():
                    refers_to = target
                    continue
                if archive and (archive.shard != shard.as_py() or archive.bytes >= file_bytes):
                    number = number + 1 if archive.shard == shard.as_py() else 0
                    yield archive.commit()
                    archive = None
                if archive is None:
                    archive = _Archive(folder, shard.as_py(), number)
                archive.add(_record(key.as_py(), uri.as_py(), refers_to.as_py(),
                                    payload.as_py() or b"", date))
        if archive:
            yield archive.commit()

    # A plan row sorts before the records that it is about.
    digest = F.sha1(F.coalesce("payload", F.lit(b"")))
    plan = revisits.select("key", "digest", F.lit(True).alias("planned"), "refers_to",
                           F.lit(None).cast("string").alias("uri"), F.lit(None).cast("binary").alias("payload"))
    rows = plan.union(records.select("key", digest, F.lit(False), F.lit(None).cast("long"), "uri", "payload"))
    manifest = (rows.mapInArrow(place, "shard long, key long, digest string, planned boolean, refers_to long, "
                                       "uri string, payload binary")
                .repartition("shard").sortWithinPartitions("shard", "key", "digest", F.desc("planned"), "uri")
                .mapInArrow(run, MANIFEST))
    manifest.write.parquet(f"{folder}/manifest")


def _header(stream: gzip.GzipFile) -> dict[str, str]:
    """Fields up to the next blank line, by lower-case name."""
    fields = {}
    while (line := stream.readline().rstrip(b"\r\n")):
        name, _, value = line.decode().partition(":")
        fields[name.lower()] = value.strip()
    return fields


def read_records(stream: gzip.GzipFile) -> Iterator[tuple]:
    """The records of one archive as rows of ``FIELDS``.

    Raises ``ValueError`` where a payload does not have the digest written
    beside it.
    """
    record = lambda name: int(name[len("<urn:record:"):-1]) if name and name != "<urn:record:null>" else None
    while stream.readline():
        head = _header(stream)
        block = stream.read(int(head["content-length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        size = int(re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)[1])
        digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:"))
        whole = head["warc-type"] == "response"
        if whole and (size != len(payload) or hashlib.sha1(payload).digest() != digest):
            raise ValueError(f"damaged payload of {head['warc-record-id']}")
        yield (record(head["warc-record-id"]), head["warc-type"], head.get("warc-target-uri"),
               record(head.get("warc-refers-to")), size, digest.hex(), payload if whole else None)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the archives that the manifest in ``folder`` names.

    Returns ``key``, ``record_type``, ``target_uri``, ``refers_to``,
    ``payload_bytes``, ``payload_digest`` (hex) and ``payload`` (null for a
    revisit).
    """
    names = [x.split()[0] for x in FIELDS.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]

    def batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True)],
                               names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        for files in batches:
            for name in files["file"]:
                rows, held = [], 0
                with store.open_input_file(f"{path}/{name.as_py()}") as raw, gzip.open(raw) as stream:
                    for row in read_records(stream):
                        rows.append(row)
                        held += row[4]
                        if held >= 1 << 24 or len(rows) >= 10_000:
                            yield batch(rows)
                            rows, held = [], 0
                if rows:
                    yield batch(rows)

    manifest = spark.read.schema(MANIFEST).parquet(f"{folder}/manifest")
    # A stated number keeps Spark from merging the tiny partitions into one task.
    return manifest.select("file").repartition(max(1, manifest.count()), "file").mapInArrow(run, FIELDS)
