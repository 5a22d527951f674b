"""Web archives (WARC): writing pages and reading them back from segmented, chunked records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidemark.llm.frames import map_batches

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
_FIELDS = "record_id string, uri string, type string, refers_to string, digest string, origin string, number int, total long, block binary"

#: Blocks that a task reads before it passes them on.
_BYTES_AT_ONCE = 32 << 20


def digest_of(payload: bytes) -> str:
    """Base32 SHA-1, as archives label payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _cut(data: bytes, size: int) -> Iterator[bytes]:
    """Pieces of about ``size`` bytes that don't end inside a UTF-8 character."""
    at = 0
    while at < len(data):
        end = min(len(data), at + size)
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        yield data[at:end]
        at = end


def chunked(payload: bytes, size: int) -> bytes:
    """HTTP chunked transfer framing: each chunk's length in hexadecimal, then its bytes; a chunk of length 0 ends it."""
    return b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in _cut(payload, size)) + b"0\r\n\r\n"


def dechunked(framed: bytes) -> bytes:
    """Payload of chunked framing; chunk extensions and trailers are skipped, a cut-off body is an error."""
    parts, at = [], 0
    while True:
        end = framed.find(b"\r\n", at)
        if end < 0:
            raise ValueError("chunked body ends without its last chunk")
        size = int(framed[at:end].split(b";")[0], 16)
        if size == 0:
            return b"".join(parts)
        at = end + 2
        if framed[at + size : at + size + 2] != b"\r\n":
            raise ValueError("chunk is shorter than it says")
        parts.append(framed[at : at + size])
        at += size + 2


def _record(headers: dict[str, object], block: bytes) -> str:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items() if v is not None), f"Content-Length: {len(block)}", "", ""]
    # The text writer's line end completes the two line ends after a record.
    return "\r\n".join(lines) + block.decode("utf-8") + "\r\n\r"


def records_of(page_id: int, url: str | None, html: str | None, digest: str, refers_to: int | None, segment_bytes: int, chunk_bytes: int) -> list[str]:
    """Records of one page: a revisit without payload, or a response in one or more segments."""
    name = lambda i: f"<urn:page:{i}>"
    uri = re.sub(r"[\s\x00-\x1f]+", "%20", url) if url else "about:blank"
    first = {"WARC-Record-ID": name(page_id), "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest}"}
    if refers_to is not None:
        return [_record({"WARC-Type": "revisit", **first, "WARC-Refers-To": name(refers_to),
                         "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"}, b"")]
    block = _HTTP + chunked((html or "").encode("utf-8"), chunk_bytes)
    parts = list(_cut(block, segment_bytes))
    if len(parts) == 1:
        return [_record({"WARC-Type": "response", **first}, block)]
    made = [_record({"WARC-Type": "response", **first, "WARC-Segment-Number": 1}, parts[0])]
    for number, part in enumerate(parts[1:], 2):
        made.append(_record({
            "WARC-Type": "continuation", "WARC-Record-ID": f"<urn:page:{page_id}:{number}>", "WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": uri,
            "WARC-Segment-Origin-ID": name(page_id), "WARC-Segment-Number": number,
            "WARC-Segment-Total-Length": len(block) if number == len(parts) else None}, part))
    return made


def write_archives(pages: DataFrame, path: str, segment_bytes: int = 32_768, chunk_bytes: int = 8_192, records_per_file: int = 4_000) -> None:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as gzipped WARC files under ``path``.

    Of pages with equal payloads the one with the largest page_id is a
    response; the others are revisits that refer to it.  Null html is an empty
    payload.  Rows with a null page_id can't be named and are left out; of a repeated page_id
    every row is written.
    """
    known = pages.where("page_id IS NOT NULL").select(F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    named = known.select("page_id", F.sha1("html").alias("sha1"))
    latest = named.groupBy("sha1").agg(F.max("page_id").alias("latest"))
    origins = named.join(latest, "sha1").select("page_id", "sha1", "latest").distinct()
    # Joining by page spreads the payloads evenly, however many pages are alike.
    joined = known.withColumn("sha1", F.sha1("html")).join(origins, ["page_id", "sha1"]).withColumn(
        "refers_to", F.when(F.col("latest") != F.col("page_id"), F.col("latest"))).withColumn("html", F.when(F.col("refers_to").isNull(), F.col("html")))

    def written(batch: pa.RecordBatch) -> dict:
        digests = [base64.b32encode(bytes.fromhex(s)).decode() for s in batch.column("sha1").to_pylist()]
        rows = zip(*(batch.column(c).to_pylist() for c in ("page_id", "url", "html")), digests, batch.column("refers_to").to_pylist())
        return {"value": [record for row in rows for record in records_of(*row, segment_bytes, chunk_bytes)]}

    records = map_batches(joined.select("page_id", "url", "html", "sha1", "refers_to"), written, "value string")
    records.write.option("compression", "gzip").option("lineSep", "\n").option("maxRecordsPerFile", records_per_file).text(path)


def parsed(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields (names in lower case) and block of each record of one archive file, gzipped as a whole, per record, or not at all.

    Records are read one after the other, so only one is held at a time.
    """
    plain = io.BytesIO(data)
    stream = io.BufferedReader(gzip.GzipFile(fileobj=plain), 1 << 20) if data[:2] == b"\x1f\x8b" else plain
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        header = []
        while (line := stream.readline()).strip():
            header.append(line.decode("utf-8", "replace"))
        lines = re.sub(r"\r?\n[ \t]+", " ", "".join(header)).splitlines()
        fields = {k.strip().lower(): v.strip() for k, v in (line.split(":", 1) for line in lines if ":" in line)}
        length = int(fields.get("content-length", -1))
        if length < 0:
            raise ValueError(f"record {fields.get('warc-record-id')} has no length")
        block = stream.read(length)
        if len(block) < length:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut off")
        yield fields, block


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Response and revisit records of the WARC files under ``path`` (``.warc`` or ``.txt``, also with ``.gz``), whole.

    Returns ``record_id``, ``uri``, ``type``, ``refers_to``, ``digest`` and
    ``payload`` (null for revisits).  Segments of a record are grouped by the
    identifier of the first, put in order and checked for gaps and for the stated
    total length; then chunked framing is undone and the payload's digest
    checked.  Broken records raise an error that names them.  An empty archive gives no rows.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.{warc,warc.gz,txt,txt.gz}").load(path).select("content")

    def records(segmented: bool) -> DataFrame:
        arrow = to_arrow_schema(StructType.fromDDL(_FIELDS))

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(values, field.type) for values, field in zip(zip(*rows), arrow)], schema=arrow)

        def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows, size = [], 0
            for content in (value for batch in batches for value in batch.column("content")):
                for f, block in parsed(content.as_py()):
                    kind, number = f.get("warc-type"), f.get("warc-segment-number")
                    if kind in ("response", "revisit", "continuation") and (number is not None) == segmented:
                        rows.append((f["warc-record-id"], f.get("warc-target-uri"), kind, f.get("warc-refers-to"), f.get("warc-payload-digest"),
                                     f.get("warc-segment-origin-id"), number and int(number), int(f["warc-segment-total-length"]) if "warc-segment-total-length" in f else None, block))
                        size += len(block)
                    if size > _BYTES_AT_ONCE:
                        yield batch_of(rows)
                        rows, size = [], 0
            if rows:
                yield batch_of(rows)

        return files.mapInArrow(read, _FIELDS)

    segment = F.struct("number", "total", "block")
    whole = records(False).select("record_id", "uri", "type", "refers_to", "digest", F.array(segment).alias("segments"))
    # The segments of one record meet in one row, as the record itself must.
    joined = records(True).groupBy(F.coalesce("origin", "record_id").alias("record_id")).agg(
        *[F.max(F.when(F.col("number") == 1, F.col(c))).alias(c) for c in ("uri", "type", "refers_to", "digest")], F.array_sort(F.collect_list(segment)).alias("segments"))

    def decoded(batch: pa.RecordBatch) -> dict:
        ids, digests, kinds, payloads = batch.column("record_id").to_pylist(), batch.column("digest").to_pylist(), batch.column("type").to_pylist(), []
        for name, kind, digest, segments in zip(ids, kinds, digests, batch.column("segments").to_pylist()):
            block = b"".join(s["block"] for s in segments)
            if segments[0]["number"] is not None and ([s["number"] for s in segments] != list(range(1, len(segments) + 1)) or segments[-1]["total"] != len(block)):
                raise ValueError(f"segments of {name} are incomplete")
            payloads.append(None if kind == "revisit" else payload_of(block))
            if payloads[-1] is not None and digest and digest != f"sha1:{digest_of(payloads[-1])}":
                raise ValueError(f"payload of {name} does not match its digest")
        return {c: batch.column(c) for c in ("record_id", "uri", "type", "refers_to", "digest")} | {"payload": payloads}

    return map_batches(whole.unionByName(joined), decoded, "record_id string, uri string, type string, refers_to string, digest string, payload binary")


def payload_of(block: bytes) -> bytes:
    """Body of an HTTP message, without chunked framing."""
    head, _, body = block.partition(b"\r\n\r\n")
    return dechunked(body) if re.search(rb"(?im)^transfer-encoding:.*\bchunked\b", head) else body
