"""Writing pages to WARC archives and reading archives back."""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from agroweather.llm.storage import with_stored_place, written

END = b"\r\n"
CHUNK_BYTES = 1 << 15
#: Records whose block is longer go on in continuation records.
SEGMENT_BYTES = 1 << 16
#: Bounds an archive's size, since a task reads whole archives.
RECORDS_A_FILE = 4000
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = ("record_id string, type string, uri string, page_id long, refers_to_record string, "
           "payload binary, payload_digest string, complete boolean, origin string, segment int, total long")


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(pages: DataFrame, path: str, date: str, least_revisit_bytes: int = 0) -> None:
    """Write ``page_id, url, html`` rows as WARC files below ``path``.

    A page is a ``response`` record with its html in chunked transfer coding. Of equal
    payloads of at least ``least_revisit_bytes`` bytes only the one with the smallest
    page_id is stored (a null counts as smallest; of repeated rows the first); the others
    become ``revisit`` records that refer to it. A null html is an empty payload. Blocks over
    ``SEGMENT_BYTES`` are written as a record and its continuations. ``date`` is the
    WARC-Date of all records. Further columns are ignored, and an empty table gives archives
    without records.

    A record's id follows the place of its page in the stored table, so both steps name it
    alike. Records end with two line ends, which Spark's text writer puts after each row.
    """
    run = uuid.uuid4().hex
    place = F.struct(F.xxhash64(F.lit(run), "place.file").alias("file"), "place.row")
    placed = with_stored_place(pages, "place").select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                                                      place.alias("place"))
    keyed = placed.select(F.sha1("html").alias("sha"), F.octet_length("html").alias("size"), "page_id", "place")
    copies = (keyed.where(F.col("size") >= least_revisit_bytes).groupBy("sha")
              .agg(F.min(F.struct("page_id", "place")).alias("first"), F.count("*").alias("n"))
              .where("n > 1").select("sha", F.col("first.place").alias("first_place")))
    known = placed.withColumn("sha", F.sha1("html")).join(written(copies, "warc-copies"), "sha", "left")
    first = F.when(F.col("first_place") != F.col("place"), F.col("first_place"))

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            names = [[_name(*place) if row >= 0 else None for *place, row in zip(batch[f"{c}_file"], batch[f"{c}_row"],
                                                                                 batch[f"{c}_row"], strict=True)]
                     for c in ("own", "first")]
            rows = zip(batch["page_id"], batch["url"], batch["html"], *names, strict=True)
            yield pd.DataFrame({"record": [r for row in rows for r in _records(*row, date)]})

    (known.select("page_id", "url", "html", F.col("place.file").alias("own_file"), F.col("place.row").alias("own_row"),
                  F.coalesce(first["file"], F.lit(0)).alias("first_file"),
                  F.coalesce(first["row"], F.lit(-1)).alias("first_row"))
     .mapInPandas(records, "record binary").select(F.col("record").cast("string"))
     .write.option("lineSep", "\r\n\r\n").option("maxRecordsPerFile", RECORDS_A_FILE).text(path))


def _name(file: int, row: int) -> str:
    digits = f"{file % (1 << 64):016x}0000{row:012x}"
    return f"<urn:uuid:{'-'.join(digits[a:b] for a, b in ((0, 8), (8, 12), (12, 16), (16, 20), (20, 32)))}>"


def _continuation(name: str, segment: int) -> str:
    """The id of a record's continuation: the number of the segment stands in the fourth group."""
    return f"{name[:29]}{segment:04x}{name[33:]}"


def _records(page_id, url, html: str, name: str, first: str | None, date: str) -> Iterator[bytes]:
    payload = html.encode()
    fields = {"WARC-Type": "revisit" if first else "response", "WARC-Record-ID": name,
              "WARC-Date": date, "WARC-Payload-Digest": f"sha1:{digest(payload)}",
              "Content-Type": "application/http;msgtype=response"}
    if url is not None:
        fields["WARC-Target-URI"] = " ".join(url.split())
    if not pd.isna(page_id):
        fields["Page-ID"] = int(page_id)
    if first:
        yield _record(fields | {"WARC-Refers-To": first, "WARC-Profile": PROFILE}, HTTP_HEAD)
        return
    chunks = (payload[at:at + CHUNK_BYTES] for at in range(0, len(payload), CHUNK_BYTES))
    block = b"".join((HTTP_HEAD, *(b"%x\r\n%b\r\n" % (len(c), c) for c in chunks), b"0\r\n\r\n"))
    if len(block) <= SEGMENT_BYTES:
        yield _record(fields, block)
        return
    parts = range(0, len(block), SEGMENT_BYTES)
    for segment, at in enumerate(parts, 1):
        own = fields if segment == 1 else {
            "WARC-Type": "continuation", "WARC-Record-ID": _continuation(name, segment), "WARC-Date": date,
            "WARC-Segment-Origin-ID": name}
        last = {"WARC-Segment-Total-Length": len(block)} if segment == len(parts) else {}
        yield _record(own | {"WARC-Segment-Number": segment} | last, block[at:at + SEGMENT_BYTES])


def _record(fields: dict, block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b" % (head.encode(), len(block), block)


def read_archives(spark, path: str) -> DataFrame:
    """Read the page records of all WARC files below ``path``, plain or gzipped.

    Returns ``record_id, type, uri, page_id, refers_to_record, payload,
    payload_digest`` and ``complete``. A record's continuations are grouped by the
    record they name as origin, put in the order of their numbers and checked against
    the total length; then chunked transfer coding is undone. ``payload_digest`` is
    the bare SHA-1 of the payload read (of a revisit: the one it states). Where
    segments are missing, lengths disagree or a chunk is cut off, ``complete`` is
    false and the payload null. Only records in segments are shuffled.
    """
    found = spark.read.format("binaryFile").load(path).select("content").mapInPandas(_parsed, RECORDS)
    whole = found.where("segment is null")
    parts = (found.where("segment is not null").groupBy("origin")
             .agg(F.array_sort(F.collect_list(F.struct("segment", "payload", "total"))).alias("parts"),
                  F.max_by(F.struct("type", "uri", "page_id"), -F.col("segment")).alias("head")))
    total = F.array_max(F.transform("parts", lambda p: p["total"]))
    numbered = F.transform("parts", lambda p: p["segment"]) == F.sequence(F.lit(1), F.size("parts"))
    joined = F.expr("aggregate(parts, cast('' as binary), (all, p) -> concat(all, p.payload))")
    sound = numbered & (total == F.octet_length("block"))
    whole_again = (parts.withColumn("block", joined)
                   .select("origin", "head", F.when(sound, F.col("block")).alias("block"))
                   .select(F.col("origin").alias("record_id"), "head.type", "head.uri", "head.page_id", "block")
                   .mapInPandas(_decoded, RECORDS))
    return whole.union(whole_again).drop("origin", "segment", "total")


def _parsed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in RECORDS.split(", ")]
    for batch in batches:
        for content in batch["content"]:
            data = gzip.decompress(content) if content[:2] == b"\x1f\x8b" else content
            rows = [_row(fields, block) for fields, block in _split(data)
                    if fields.get("warc-type") in ("response", "revisit", "continuation")]
            yield _frame(rows, columns)


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=columns)
    return frame.astype({"page_id": "Int64", "segment": "Int32", "total": "Int64", "complete": "boolean"})


def _split(data: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
    """Each record's fields, with lower-case names, and its block."""
    at = data.find(b"WARC/")
    while at >= 0:
        head = data.find(END + END, at)
        if head < 0:
            return
        lines = data[at:head].decode("utf-8", "replace").split("\r\n")[1:]
        fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
        start = head + 4
        stop = start + int(fields.get("content-length", 0))
        yield fields, data[start:stop]
        at = data.find(b"WARC/", stop)


def _row(fields: dict[str, str], block: bytes) -> tuple:
    record, segment = fields.get("warc-record-id"), fields.get("warc-segment-number")
    page, total = fields.get("page-id"), fields.get("warc-segment-total-length")
    head = (record, fields["warc-type"], fields.get("warc-target-uri"), int(page) if page else None,
            fields.get("warc-refers-to"))
    if segment:
        return (*head, block, None, None, fields.get("warc-segment-origin-id", record), int(segment),
                int(total) if total else None)
    if head[1] == "revisit":
        return (*head, None, fields.get("warc-payload-digest", "").removeprefix("sha1:"), True, None, None, None)
    payload = http_payload(block)
    return (*head, payload, None if payload is None else digest(payload), payload is not None, None, None, None)


def _decoded(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = [c.split()[0] for c in RECORDS.split(", ")]
    for batch in batches:
        rows = []
        for record, kind, uri, page, block in batch.itertuples(index=False):
            payload = None if block is None else http_payload(block)
            rows.append((record, kind, uri, None if pd.isna(page) else int(page), None, payload,
                         None if payload is None else digest(payload), payload is not None, None, None, None))
        yield _frame(rows, columns)


def http_payload(block: bytes) -> bytes | None:
    """The body of an HTTP message, without its transfer coding; null if cut off."""
    head, found, body = block.partition(END + END)
    if not found:
        return None
    if b"transfer-encoding: chunked" not in head.lower():
        return body
    parts, at = [], 0
    while True:
        line = body.find(END, at)
        try:
            size = int(body[at:line].split(b";")[0], 16) if line >= 0 else -1
        except ValueError:
            return None
        if size < 0 or line + 2 + size > len(body):
            return None
        if size == 0:
            return b"".join(parts)
        parts.append(body[line + 2:line + 2 + size])
        at = line + 2 + size + 2
