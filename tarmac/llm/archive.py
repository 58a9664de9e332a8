"""Web archives in seekable Zstandard bundles.

Records are gathered into frames that decompress on their own; a seek table at
the end of each bundle lists the frames.  An index names the bundle, frame and
offset within the frame of every record, so one record can be read without
reading the rest.  Pages whose content was stored before are kept as short
"revisit" records that name the first one.

Each writing task makes bundles under new names and reports what they hold; the
index keeps the reports of the attempts that Spark accepted.  So a repeated or
lost task leaves at most a bundle that no index row names.
"""

from __future__ import annotations

import hashlib
import re
import struct
import uuid
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.texts import slices
from tarmac.session import materialize, new_work_path
from tarmac.sources.tables import read_table

# Payloads shorter than this are always stored in full.
REVISIT_BYTES = 100
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 1 << 28
LEVEL = 6
# The seekable format's marks: a skippable frame with the seek table, and the end of its footer.
TABLE_MARK, FOOTER_MARK = 0x184D2A5E, 0x8F92EAB1
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int64()), ("offset", pa.int64())])


def with_first_copies(pages: DataFrame) -> DataFrame:
    """page_id, url, html, digest and refers_to: the smallest page_id with the same payload, where that is another."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    pages = pages.select("page_id", "url", "html", F.sha2(payload, 256).alias("digest"),
                         F.octet_length(payload).alias("bytes"))
    first = (pages.where(F.col("bytes") >= REVISIT_BYTES).groupBy("digest")
             .agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
             .select(F.col("digest").alias("copied"), "first_id"))
    # Short payloads get keys of their own, so that many empty pages don't meet in one task.
    key = F.when(F.col("bytes") >= REVISIT_BYTES, F.col("digest")).otherwise(F.col("page_id").cast("string"))
    return (pages.join(first, key == F.col("copied"), "left")
            .select("page_id", "url", "html", "digest",
                    F.when(F.col("page_id") != F.col("first_id"), F.col("first_id")).alias("refers_to")))


def record(page_id: int | None, url: str | None, html: str | None, digest: str, refers_to: int | None, date: str) -> bytes:
    """One archive record; a revisit has no payload of its own."""
    payload = b"" if refers_to is not None else (html or "").encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{digest}", f"Content-Length: {len(payload)}"]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~')}")
    if refers_to is not None:
        head += [f"WARC-Profile: {SAME_PAYLOAD}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join([*head, "", ""]).encode() + payload + b"\r\n\r\n"


LINE_END = re.compile(b"\r\n")


def parse_record(frame: memoryview, offset: int) -> tuple[dict[str, str], bytes]:
    """Head fields and payload of the record at ``offset`` of a decompressed frame."""
    end = offset
    lines = []
    while not lines or lines[-1]:
        stop = LINE_END.search(frame, end).start()
        lines.append(bytes(frame[end:stop]).decode())
        end = stop + 2
    fields = dict(line.split(": ", 1) for line in lines[1:-1])
    return fields, bytes(frame[end:end + int(fields["Content-Length"])])


class BundleWriter:
    """Writes one bundle: frames as they fill up, and the seek table at the end."""

    def __init__(self, folder: str) -> None:
        self.name = f"{uuid.uuid4().hex}.warc.zst"
        files, path = fs.FileSystem.from_uri(f"{folder}/bundles")
        files.create_dir(path)
        self.file = files.open_output_stream(f"{path}/{self.name}", compression=None)
        self.packer = zstandard.ZstdCompressor(level=LEVEL)
        self.frame, self.sizes = bytearray(), []

    def add(self, data: bytes) -> tuple[int, int]:
        """Frame number and offset in the frame of the added record."""
        place = len(self.sizes), len(self.frame)
        self.frame += data
        if len(self.frame) >= FRAME_BYTES:
            self.end_frame()
        return place

    def end_frame(self) -> None:
        if self.frame:
            packed = self.packer.compress(bytes(self.frame))
            self.file.write(packed)
            self.sizes.append((len(packed), len(self.frame)))
            self.frame = bytearray()

    def size(self) -> int:
        return sum(packed for packed, _ in self.sizes)

    def close(self) -> None:
        self.end_frame()
        table = b"".join(struct.pack("<II", *sizes) for sizes in self.sizes)
        footer = struct.pack("<IBI", len(self.sizes), 0, FOOTER_MARK)
        self.file.write(struct.pack("<II", TABLE_MARK, len(table) + len(footer)) + table + footer)
        self.file.close()


class BundleReader:
    """Reads single frames of a bundle by its seek table."""

    def __init__(self, folder: str, name: str) -> None:
        files, path = fs.FileSystem.from_uri(f"{folder}/bundles/{name}")
        self.file = files.open_input_file(path)
        size = self.file.size()
        count, _, mark = struct.unpack("<IBI", self.file.read_at(9, size - 9))
        if mark != FOOTER_MARK:
            raise ValueError(f"{name} has no seek table")
        self.frames, start = [], 0
        for packed, plain in struct.iter_unpack("<II", self.file.read_at(8 * count, size - 9 - 8 * count)):
            self.frames.append((start, packed, plain))
            start += packed

    def frame(self, number: int) -> memoryview:
        start, packed, plain = self.frames[number]
        return memoryview(zstandard.ZstdDecompressor().decompress(self.file.read_at(packed, start), plain))


def write_archive(pages: DataFrame, folder: str, date: str | None = None) -> None:
    """Store a record for every row of ``pages`` (page_id, url, html) below ``folder``, with an index.

    Of rows with equal payloads of at least ``REVISIT_BYTES`` bytes, those with
    the smallest page_id keep the payload and the others refer to it.  A null
    html is an empty payload.  Repeated rows are all stored; a row without
    page_id too, as a record without a number.  ``folder`` must be new and one that every executor reaches.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches):
        bundle = None
        for batch in slices(batches):
            bundle = bundle or BundleWriter(folder)
            ids = batch.column("page_id").to_pylist()
            places = [bundle.add(record(*row, date)) for row in zip(
                ids, *(batch.column(name).to_pylist() for name in ("url", "html", "digest", "refers_to")))]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array([bundle.name] * len(ids)), pa.array([frame for frame, _ in places]),
                 pa.array([offset for _, offset in places])], schema=INDEX)
            if bundle.size() >= BUNDLE_BYTES:
                bundle.close()
                bundle = None
        if bundle:
            bundle.close()

    (with_first_copies(pages).withColumn("page_id", F.col("page_id").cast("bigint"))
     .mapInArrow(write, "page_id bigint, bundle string, frame bigint, offset bigint")
     .write.parquet(f"{folder}/index"))


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, record_type, refers_to, payload_bytes, payload_digest, payload) of every indexed record.

    Size and digest are taken from the payload as read; a revisit has none of its own.
    """
    def number(uri: str | None) -> int | None:
        digits = (uri or "").strip("<>").removeprefix("urn:page:")
        return int(digits) if digits else None

    def read(batches):
        name, bundle, at, frame = None, None, None, None
        for batch in slices(batches, 200):
            rows = []
            for row in batch.to_pylist():
                if row["bundle"] != name:
                    name, at, bundle = row["bundle"], None, BundleReader(folder, row["bundle"])
                if row["frame"] != at:
                    at, frame = row["frame"], bundle.frame(row["frame"])
                fields, payload = parse_record(frame, row["offset"])
                own = fields["WARC-Type"] == "response"
                rows.append((number(fields["WARC-Record-ID"]), fields["WARC-Type"], number(fields.get("WARC-Refers-To")),
                             len(payload) if own else None, hashlib.sha256(payload).hexdigest() if own else None,
                             payload if own else None))
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary())
            yield pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), kinds)],
                names=["page_id", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"])

    # A frame is read by one task, and large bundles by many.
    return (spark.read.parquet(f"{folder}/index").repartition("bundle", "frame")
            .sortWithinPartitions("bundle", "frame", "offset")
            .mapInArrow(read, "page_id bigint, record_type string, refers_to bigint, payload_bytes bigint, "
                              "payload_digest string, payload binary"))


def archived_payloads(spark: SparkSession, folder: str) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to): size and digest of every record's full payload.

    Those of a revisit are the ones of the record that it refers to.
    """
    records = read_archive(spark, folder).drop("payload")
    # Records without refers_to get random keys in the join, so that they don't meet in one task.
    records = materialize(records).withColumn("link", F.coalesce("refers_to", -1 - F.abs(F.xxhash64("page_id") % (1 << 40))))
    wanted = records.where("refers_to IS NOT NULL").select(F.col("refers_to").alias("page_id")).distinct()
    sources = (records.where("record_type = 'response'").join(wanted, "page_id", "left_semi")
               .groupBy(F.col("page_id").alias("source"))
               .agg(F.first("payload_bytes").alias("source_bytes"), F.first("payload_digest").alias("source_digest")))
    return (records.join(sources, F.col("link") == F.col("source"), "left")
            .select("page_id", F.coalesce("payload_bytes", "source_bytes").alias("payload_bytes"),
                    F.coalesce("payload_digest", "source_digest").alias("payload_digest"), "record_type", "refers_to"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages in the shared folder, then report what the archive holds of each."""
    folder = new_work_path(spark, "archive")
    write_archive(read_table(spark, data_dir, "pages"), folder)
    return archived_payloads(spark, folder)
