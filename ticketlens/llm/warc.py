"""Web archives: pages written to sharded WARC files in a fixed order, and read back.

Pages are divided into ranges of ids with equal amounts of data, which follow
from exact sums, and sorted by id and payload digest. A range goes into files that
are closed once they reach a compressed size; each record is a gzip member of
its own, so a reader can start at any record. Headers, lengths
and digests are made from the payload. Files get their names when complete, and
a manifest that Spark commits lists the files that count. Names, order, dates
and record ids depend only on the rows, so a repeated task writes the same
bytes.

Of equal payloads the page with the smallest id holds the response; the others
become revisit records that refer to it.

Defined cases: a null payload is empty. A null or empty address becomes a
``urn:page:`` name. Rows that repeat the smallest id of a payload are responses
too. A null page id comes first, is written without an id and never counts as
the smallest. Extra columns are ignored; an empty table gives no files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ticketlens.llm.shared_files import new_folder, whole_file
from ticketlens.sources.storage import materialize, open_system
from ticketlens.sources.tables import read_table

#: Compressed bytes after which a file is closed.
FILE_BYTES = 64 << 20
#: Bytes of payloads and headers in a range of pages, which one task writes; few enough to sort in memory.
RANGE_BYTES, HEADER_BYTES = 128 << 20, 1 << 10
#: Payloads of at least this many bytes are stored once.
LEAST_SHARED_BYTES = 0
CAPTURED = "1970-01-01T00:00:00Z"
MANIFEST = "file string, records long, bytes long"
RECORD = ("page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, "
          "url string, file string, offset long")


def sha1_base32(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def _name(page_id: int | None, digest: str) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'page:{page_id}:{digest}')}>"


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One WARC record: an HTTP response, or a revisit of the page that holds the same payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    address = "".join(c if c > " " else "%%%02X" % ord(c) for c in url) if url else f"urn:page:{page_id}"
    digest = sha1_base32(payload)
    head = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", _name(page_id, digest)),
            ("WARC-Date", CAPTURED), ("WARC-Target-URI", address),
            ("WARC-Payload-Digest", f"sha1:{digest}"), ("WARC-Block-Digest", f"sha1:{sha1_base32(block)}"),
            ("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(block)))]
    if page_id is not None:
        head.append(("X-Page-Id", str(page_id)))
    if refers_to is not None:
        head += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                 ("WARC-Refers-To", _name(refers_to, digest)), ("X-Refers-To-Page-Id", str(refers_to))]
    lines = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head) + "\r\n"
    return lines.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n"


def _payload() -> Column:
    return F.coalesce(F.col("html"), F.lit("")).cast("binary")


def _digest() -> Column:
    return F.unhex(F.sha1(_payload()))


def _revisits(pages: DataFrame, least: int) -> DataFrame:
    """``page_id, digest, refers_to`` of the payloads that a page with a smaller id has too."""
    digests = materialize(pages.select("page_id", F.octet_length(_payload()).alias("size"), _digest().alias("digest")))
    shared = materialize(digests.where(F.col("size") >= least).groupBy("digest", "size")
                         .agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("rows"))
                         .where("rows > 1 and refers_to is not null").select("digest", "size", "refers_to"))
    return digests.join(shared, ["digest", "size"]).where("not page_id <=> refers_to").select(
        "page_id", "digest", "refers_to")


def range_starts(pages: DataFrame, range_bytes: int = RANGE_BYTES) -> list[int]:
    """The ids at which new ranges begin, each with about ``range_bytes``.

    They follow from exact sums over all smaller ids, so they do not depend on
    how Spark deals out the rows. There is one for every range of data.
    """
    size = F.sum(F.octet_length(_payload()) + HEADER_BYTES)
    sizes = materialize(pages.where("page_id is not null").groupBy("page_id").agg(size.alias("size"))
                        .repartitionByRange("page_id").select("*", F.spark_partition_id().alias("part")))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row for every partition
    parts = sizes.groupBy("part").agg(F.sum("size").alias("size")).select("part", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("part").orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)
    place = F.floor((F.col("before") + F.coalesce(F.sum("size").over(within), F.lit(0))) / range_bytes)
    return sorted(r.start for r in sizes.join(F.broadcast(parts), "part").select("page_id", place.alias("place"))
                  .groupBy("place").agg(F.min("page_id").alias("start")).collect())


def write_warc(pages: DataFrame, folder: str, file_bytes: int = FILE_BYTES,
               least_shared: int = LEAST_SHARED_BYTES, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Write ``(page_id, url, html)`` rows below ``folder``; returns the manifest of complete files.

    The same pages give the same files, byte for byte.
    """
    starts = np.array(range_starts(pages, range_bytes), np.int64)

    @F.arrow_udf("int")
    def range_of(ids: pa.Array) -> pa.Array:
        found = np.searchsorted(starts, ids.fill_null(0).to_numpy(zero_copy_only=False), "right")
        return pa.array(np.where(ids.is_null().to_numpy(zero_copy_only=False), 0, found).astype(np.int32))

    # What a payload refers to travels as a row of its own just before the pages with that id and payload,
    # so payloads move once.
    rows = pages.select("page_id", _digest().alias("digest"), "url", "html",
                        F.lit(None).cast("long").alias("refers_to"), F.lit(1).alias("kind"))
    notes = _revisits(pages, least_shared).distinct().select(
        "page_id", "digest", F.lit(None).cast("string").alias("url"), F.lit(None).cast("string").alias("html"), "refers_to",
        F.lit(0).alias("kind"))
    ordered = (rows.unionByName(notes).withColumn("range", range_of("page_id")).repartition("range")
               .sortWithinPartitions("range", "page_id", "digest", "kind", "url"))
    schema = to_arrow_schema(StructType.fromDDL(MANIFEST))

    def records(batches) -> Iterator[tuple[int, bytes]]:
        noted, target = None, None
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                for row in batch.slice(at, 500).to_pylist():
                    key = row["page_id"], row["digest"]
                    if not row["kind"]:
                        noted, target = key, row["refers_to"]
                        continue
                    refers_to = target if noted == key else None
                    payload = (row["html"] or "").encode("utf-8", "surrogatepass")
                    yield row["range"], gzip.compress(record_bytes(row["page_id"], row["url"], payload, refers_to),
                                                      6, mtime=0)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, at, number = records(batches), None, 0
        first = next(source, None)
        while first:
            number = number + 1 if first[0] == at else 0
            at = first[0]
            name, count, size = f"pages-{at:06d}-{number:06d}.warc.gz", 0, 0
            with whole_file(folder, name) as out:
                while first and first[0] == at and size < file_bytes:
                    out.write(first[1])
                    count, size = count + 1, size + len(first[1])
                    first = next(source, None)
            yield pa.RecordBatch.from_arrays([pa.array([v], f.type) for v, f in zip((name, count, size), schema)],
                                             schema=schema)

    return materialize(ordered.mapInArrow(write, MANIFEST))


def _members(stream) -> Iterator[tuple[int, bytes]]:
    """Offset and content of every gzip member of a file."""
    offset, data = 0, b""
    while data or (data := stream.read(1 << 20)):
        unpack, parts, start = zlib.decompressobj(31), [], offset
        while not unpack.eof:
            if not data and not (data := stream.read(1 << 20)):
                raise ValueError("an archive ends inside a record")
            parts.append(unpack.decompress(data))
            offset += len(data) - len(unpack.unused_data)
            data = unpack.unused_data
        yield start, b"".join(parts)


def parse_record(data: bytes) -> dict:
    """Fields of a record; raises if a digest or length is wrong."""
    stream = io.BytesIO(data)
    head = {}
    for line in iter(stream.readline, b"\r\n"):
        key, _, value = line.decode("utf-8", "surrogatepass").rstrip("\r\n").partition(": ")
        head[key] = value
    block = stream.read(int(head["Content-Length"]))
    if head["WARC-Block-Digest"] != f"sha1:{sha1_base32(block)}" or stream.read() != b"\r\n\r\n":
        raise ValueError(f"record {head['WARC-Record-ID']} is damaged")
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(http.rpartition(b"Content-Length: ")[2])
    response = head["WARC-Type"] == "response"
    if response and (len(payload) != size or head["WARC-Payload-Digest"] != f"sha1:{sha1_base32(payload)}"):
        raise ValueError(f"payload of {head['WARC-Record-ID']} is damaged")
    number = lambda key: int(head[key]) if key in head else None
    return {"page_id": number("X-Page-Id"), "payload_bytes": size, "record_type": head["WARC-Type"],
            "payload_digest": head["WARC-Payload-Digest"].partition(":")[2],
            "refers_to": number("X-Refers-To-Page-Id"), "url": head["WARC-Target-URI"], "payload": payload}


def read_warc(manifest: DataFrame, folder: str) -> DataFrame:
    """A row for every record of the manifest's files; every digest is checked."""
    schema = to_arrow_schema(StructType.fromDDL(RECORD))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_system(folder)
        for name in (n for batch in batches for n in batch.column(0).to_pylist()):
            found = []
            with system.open_input_stream(f"{path}/{name}", compression=None) as stream:
                for offset, data in _members(stream):
                    row = parse_record(data)
                    del row["payload"]
                    found.append(row | {"file": name, "offset": offset})
                    if len(found) == 5000:
                        yield pa.RecordBatch.from_pylist(found, schema=schema)
                        found = []
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    # Few rows, each a whole file of work: as many partitions as files.
    files = max(1, manifest.count())
    return manifest.select("file").repartition(files).mapInArrow(read, RECORD)


def archive_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, then list the archives' records."""
    folder = new_folder(spark, "warc")
    records = read_warc(write_warc(read_table(spark, tables_dir, "pages"), folder), folder)
    return records.withColumn("file", F.concat(F.lit(f"{folder}/"), "file"))
