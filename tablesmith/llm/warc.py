"""WARC archives of web pages: writing, and reading back with segment reassembly.

Pages become records of bounded size: a long HTTP response is cut into a first segment and
continuation records. Reading groups the continuations by the identifier of their origin,
orders them by segment number, verifies the total length, and decodes the chunked transfer
framing to get the payload. Spark writes and lists the files, so any file system works.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..jobs.common import read
from ..sources.locations import output_path
from .rows import NULL_ID

END = b"\r\n\r\n"
SEGMENT_BYTES = 1 << 16
CHUNK_BYTES = 1 << 13
#: Bounds the size of a file, as readers load files whole.
RECORDS_PER_FILE = 1000

RECORDS = "origin string, segment int, total long, page long, refers long, digest string, type string, block binary"
PAGES = "page long, payload binary, payload_digest string, record_type string, refers long, intact boolean"


def payload_digest(payload: bytes) -> str:
    """The upper-case base32 SHA-1 that WARC headers carry."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   min_revisit_bytes: int = 0) -> None:
    """Writes a WARC record for each page into a new folder ``path`` of gzip files.

    Of pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the largest
    id is a response and the others are revisits that name it. Rows that repeat the largest id are
    all responses. A NULL html is an empty payload; a NULL url is an empty address.
    """
    whole = pages.select(F.coalesce(pages[id_col].cast("long"), F.lit(NULL_ID)).alias("page"),
                         F.coalesce(pages[url_col], F.lit("")).alias("url"),
                         F.coalesce(pages[html_col], F.lit("")).cast("binary").alias("payload"))
    keys = whole.select("page", F.sha1("payload").alias("sha"), F.octet_length("payload").alias("size"))
    copies = (keys.filter(F.col("size") >= min_revisit_bytes).groupBy("sha")
              .agg(F.max("page").alias("refers"), F.min("page").alias("least")).filter("refers > least").select("sha", "refers"))
    (whole.withColumn("sha", F.sha1("payload")).join(copies, "sha", "left")
     .withColumn("refers", F.expr("if(refers > page, refers, null)"))
     .select("page", "url", "payload", "refers").mapInArrow(_records, "value binary")
     .select(F.col("value").cast("string"))
     .write.option("lineSep", END.decode()).option("compression", "gzip").option("maxRecordsPerFile", RECORDS_PER_FILE).text(path))


def _record(kind: str, block: bytes, **fields) -> bytes:
    lines = [b"WARC/1.1", f"WARC-Type: {kind}".encode(), b"WARC-Date: 2024-01-01T00:00:00Z"]
    lines += [f"{name.replace('_', '-')}: {value}".encode() for name, value in fields.items()]
    return b"\r\n".join([*lines, b"Content-Length: %d" % len(block)]) + END + block


def _records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The records of each page, without the blank lines that end them."""
    for batch in batches:
        for at in range(0, batch.num_rows, 500):
            out = []
            for page, url, payload, refers in zip(*(c.to_pylist() for c in batch.slice(at, 500).columns)):
                name = f"<{uuid.uuid4().urn}>"
                about = {"WARC_Target_URI": " ".join(url.split()), "WARC_Payload_Digest": f"sha1:{payload_digest(payload)}",
                         "Content_Type": "application/http;msgtype=response", "Page_ID": page}
                if refers is not None:
                    head = b"HTTP/1.1 200 OK\r\nContent-Length: %d" % len(payload) + END
                    out.append(_record("revisit", head, WARC_Record_ID=name, **about, Refers_To_Page_ID=refers,
                                       WARC_Profile="http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))
                    continue
                chunks = [payload[i:i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
                body = b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks) + b"0" + END
                block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked" + END + body
                parts = [block[i:i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
                if len(parts) == 1:
                    out.append(_record("response", block, WARC_Record_ID=name, **about))
                    continue
                out.append(_record("response", parts[0], WARC_Record_ID=name, **about, WARC_Segment_Number=1))
                for n, part in enumerate(parts[1:], 2):
                    last = {"WARC_Segment_Total_Length": len(block)} if n == len(parts) else {}
                    out.append(_record("continuation", part, WARC_Record_ID=f"<{uuid.uuid4().urn}>", WARC_Segment_Origin_ID=name,
                                       WARC_Segment_Number=n, **last))
            yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["value"])


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``(page, payload, payload_digest, record_type, refers, intact)`` for each page of the archives.

    ``intact`` tells whether all segments are there with the stated total length and the payload
    has the digest of its header; a revisit has no payload of its own. Only segmented records are
    shuffled.
    """
    files = spark.read.format("binaryFile").load(path).select("content")
    whole = files.mapInArrow(lambda b: _parse(b, segmented=False), RECORDS)
    parts = files.mapInArrow(lambda b: _parse(b, segmented=True), RECORDS)
    parts = parts.repartition("origin").sortWithinPartitions("origin", "segment")
    return whole.mapInArrow(_assemble, PAGES + ", size long").union(parts.mapInArrow(_assemble, PAGES + ", size long"))


def _parse(batches: Iterator[pa.RecordBatch], segmented: bool) -> Iterator[pa.RecordBatch]:
    names = [f.split()[0] for f in RECORDS.split(", ")]
    types = [pa.string(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.binary()]
    for batch in batches:
        for content in batch.column("content"):
            data, at, out = gzip.decompress(content.as_py()), 0, []
            while at < len(data):
                body = data.index(END, at) + len(END)
                head = headers(data[at:body])
                at = body + int(head["content-length"]) + len(END)
                if ("warc-segment-number" in head) == segmented:
                    number = lambda name: int(head[name]) if name in head else None
                    out.append((head.get("warc-segment-origin-id", head["warc-record-id"]), number("warc-segment-number"),
                                number("warc-segment-total-length"), number("page-id"), number("refers-to-page-id"),
                                head.get("warc-payload-digest"), head["warc-type"], data[body:at - len(END)]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)


def headers(block: bytes) -> dict[str, str]:
    """The named fields of a record or of an HTTP message. Names have no case, and blanks after the colon are optional."""
    fields = (line.partition(":") for line in block.decode("utf-8", "replace").strip().split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in fields}


def _assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the blocks of each origin, which arrive together and in order, and decodes them."""
    def finish(parts):
        origin, *_ = parts[0]
        block = b"".join(p[7] for p in parts)
        total = parts[-1][2]
        complete = parts[0][6] != "continuation" and (len(parts) == 1 and parts[0][1] is None or total == len(block)
                                                      and [p[1] for p in parts] == list(range(1, len(parts) + 1)))
        _, _, _, page, refers, digest, kind, _ = parts[0]
        head, _, body = block.partition(END)
        http = headers(head)
        if kind == "revisit":
            size = int(http["content-length"])
            return page, None, digest.removeprefix("sha1:"), kind, refers, complete, size
        payload = dechunk(body) if http.get("transfer-encoding", "").lower() == "chunked" else body
        found = payload_digest(payload)
        return page, payload, found, kind, refers, complete and digest == f"sha1:{found}", len(payload)

    types = [pa.int64(), pa.binary(), pa.string(), pa.string(), pa.int64(), pa.bool_(), pa.int64()]
    names = ["page", "payload", "payload_digest", "record_type", "refers", "intact", "size"]
    parts, out = [], []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if parts and row[0] != parts[0][0]:
                out.append(finish(parts))
                parts = []
            parts.append(row)
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
            out = []
    if parts:
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(finish(parts), types)], names)


def dechunk(body: bytes) -> bytes:
    """The payload inside HTTP/1.1 chunked transfer framing. A body that ends early gives what is there."""
    out, at = [], 0
    while (line := body.find(b"\r\n", at)) >= 0 and (size := int(body[at:line].split(b";")[0], 16)):
        out.append(body[line + 2:line + 2 + size])
        at = line + 4 + size
    return b"".join(out)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archives every page in a new folder and describes each page as read back from it."""
    path = f"{output_path(spark, 'page_archives', data_dir)}/{uuid.uuid4().hex}"
    write_archives(read(spark, data_dir, "pages"), path)
    outer = lambda c: F.when(F.col(c) != NULL_ID, F.col(c))
    return read_archives(spark, path).select(outer("page").alias("page_id"), F.col("size").alias("payload_bytes"), "payload_digest",
                                             "record_type", outer("refers").alias("refers_to"), "intact")
