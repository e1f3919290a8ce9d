"""Web pages in seekable Zstandard bundles of WARC records.

A bundle is a run of Zstandard frames that can be decompressed one by one,
each holding some whole WARC records, and ends with a seek table in a frame
that ordinary Zstandard readers skip. An index maps every record to its
bundle, frame and place in the decompressed frame.

A payload that several pages share is stored once: the page with the largest
id is a ``response`` record, the others are ``revisit`` records that name it.
"""

from __future__ import annotations

import struct
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martwright.llm.common import in_batches, rows_of, shared_files, stored, utf8, write_file
from martwright.plans.workspace import run_folder

#: Payloads shorter than this are always stored.
LEAST_SHARED = 1000
#: A frame is closed once its records have so many bytes, a bundle once its frames have.
FRAME_BYTES = 1 << 20
BUNDLE_BYTES = 64 << 20

#: Marks of the Zstandard seekable format: the skippable frame, and the end of the seek table.
SKIPPABLE, SEEKABLE = 0x184D2A5E, 0x8F92EAB1

INDEX = pa.schema([("page_id", pa.int64()), ("bundle", pa.string()), ("frame", pa.int32()),
                   ("offset", pa.int64()), ("length", pa.int64())])
RECORDS = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                     ("payload_digest", pa.string()), ("payload_bytes", pa.int64()), ("url", pa.string()),
                     ("payload", pa.binary())])


def seek_table(frames: list[tuple[int, int]]) -> bytes:
    """The closing frame for frames of these compressed and decompressed sizes."""
    entries = b"".join(struct.pack("<2I", *sizes) for sizes in frames)
    table = entries + struct.pack("<IBI", len(frames), 0, SEEKABLE)
    return struct.pack("<2I", SKIPPABLE, len(table)) + table


def frame_places(source) -> list[tuple[int, int, int]]:
    """Start, compressed and decompressed size of each frame, from the end of an open bundle."""
    end = source.size()
    count, _, mark = struct.unpack("<IBI", source.read_at(9, end - 9))
    if mark != SEEKABLE:
        raise ValueError("not a seekable bundle")
    entries = struct.iter_unpack("<2I", source.read_at(8 * count, end - 9 - 8 * count))
    places, at = [], 0
    for packed, size in entries:
        places.append((at, packed, size))
        at += packed
    return places


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None,
           date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP head, and so the payload's length, but not the payload."""
    name = lambda page: f"<urn:page:{'' if page is None else page}>"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}"]
    if url is not None:
        head.append("WARC-Target-URI: " + "".join(c if c.isprintable() and c != " " else "%20" for c in url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: {name(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += [f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http;msgtype=response",
             f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(head).encode() + block + b"\r\n\r\n"


def parse(data: bytes) -> tuple:
    """A record's columns as in RECORDS; a revisit has no payload of its own."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: int(name[len("<urn:page:"):-1]) if name and name != "<urn:page:>" else None
    revisit = fields["WARC-Type"] == "revisit"
    return (page(fields["WARC-Record-ID"]), fields["WARC-Type"], page(fields.get("WARC-Refers-To")),
            fields["WARC-Payload-Digest"].removeprefix("sha1:"), int(http.rpartition(b": ")[2]),
            fields.get("WARC-Target-URI"), None if revisit else payload)


def write(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write a record per page into bundles under ``folder``; return the stored index.

    A null html is an empty payload, a null url is left out, other columns are
    ignored. Repeated rows get a record each; where several rows with one
    payload hold its largest id, all of them are responses. Pages without an id
    are responses. No pages give no bundles.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    rows = pages.select("page_id", "url", utf8("html").alias("payload")).withColumn("digest", F.sha1("payload"))
    # Stored first, so that Spark can split the rows of a payload that very many pages share among tasks.
    shared = stored(rows.filter(F.octet_length("payload") >= LEAST_SHARED).groupBy("digest").agg(
        F.max("page_id").alias("response"), F.count("*").alias("copies")).filter("copies > 1"), "shared-payloads")
    refers_to = F.when(F.col("response") != F.col("page_id"), F.col("response"))
    records = rows.join(shared, "digest", "left").select(
        "page_id", "url", "payload", "digest", refers_to.alias("refers_to"))

    def indexed(batches) -> Iterator[tuple]:
        packer, frames, places, held, size = zstandard.ZstdCompressor(), [], [], [], 0

        def close_frame():
            if held:
                frames.append((packer.compress(b"".join(held)), size))

        def close_bundle():
            table = seek_table([(len(data), whole) for data, whole in frames])
            name = write_file(folder, "pages.warc.zst", [*(data for data, _ in frames), table])
            return [(page, name, frame, offset, length) for page, frame, offset, length in places]

        for page, url, payload, digest, original in rows_of(batches):
            data = record(page, url, payload, digest, original, date)
            places.append((page, len(frames), size, len(data)))
            held.append(data)
            size += len(data)
            if size >= FRAME_BYTES:
                close_frame()
                held, size = [], 0
                if sum(len(data) for data, _ in frames) >= BUNDLE_BYTES:
                    yield from close_bundle()
                    frames, places = [], []
        close_frame()
        if frames:
            yield from close_bundle()

    return stored(records.mapInArrow(lambda b: in_batches(indexed(b), INDEX),
                                     "page_id long, bundle string, frame int, offset long, length long"), "warc-index")


def read(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` lists, all or some: only the frames that hold them are decompressed."""

    def found(batches) -> Iterator[tuple]:
        files, path = shared_files(folder)
        unpacker, opened, frame_at, source, places, frame = zstandard.ZstdDecompressor(), None, None, None, [], b""
        for _, bundle, number, offset, length in rows_of(batches):
            if bundle != opened:
                if source:
                    source.close()
                source, opened, frame_at = files.open_input_file(f"{path}/{bundle}"), bundle, None
                places = frame_places(source)
            if number != frame_at:
                start, packed, size = places[number]
                frame, frame_at = unpacker.decompress(source.read_at(packed, start), max_output_size=size), number
            yield parse(frame[offset:offset + length])

    return (index.repartition("bundle", "frame").sortWithinPartitions("bundle", "frame", "offset")
            .mapInArrow(lambda b: in_batches(found(b), RECORDS, 256),
                        "page_id long, record_type string, refers_to long, payload_digest string, "
                        "payload_bytes long, url string, payload binary"))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write ``pages`` as WARC bundles and list the records read back from them."""
    folder = run_folder(spark, "warc")
    index = write(spark.read.parquet(f"{root}/pages.parquet"), folder)
    return read(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
