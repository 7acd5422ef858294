"""Web archives (WARC): writing pages once per distinct payload, and reading archives back.

Of pages with the same payload, one is stored as a ``response`` record and the others as
``revisit`` records, which name the response and the payload's digest but hold no payload.
Which page becomes the response is settled on page headers alone, grouped by digest.

Archives are written and read with Spark's own file formats, so they can lie in any store that
Spark reaches.  A file holds one task's records; readers hold one file at a time.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import stored, whole_text
from ledgerline.session import scratch_path

LINE = "\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEADER = f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}{LINE}"
RECORD_FIELDS = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "url": "WARC-Target-URI",
                 "payload_digest": "WARC-Payload-Digest", "refers_to": "WARC-Refers-To"}
# What a reader finds in a record's payload, whatever its header says.
_FOUND = {"found_bytes": pa.int64(), "found_digest": pa.string(), "payload": pa.binary()}
_SCHEMA = pa.schema([*((name, pa.string()) for name in RECORD_FIELDS), *_FOUND.items()])


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32: every ten of its 40 hexadecimal digits are eight characters."""
    def spelt(digits: Column) -> Column:
        parts = [F.lpad(F.conv(F.substring(digits, at, 10), 16, 32), 8, "0") for at in (1, 11, 21, 31)]
        return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", BASE32)

    # As an array's element the hash is computed once, not again for every part.
    return F.get(F.transform(F.array(F.sha1(payload)), spelt), 0)


def record_id(id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(id.cast("string"), F.lit("")), F.lit(">"))


def resolve_revisits(headers: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``refers_to`` to ``(id, payload_digest, payload_bytes)``: the largest id with that payload.

    It is null for that page itself, for payloads under ``least_bytes`` and where no page with
    the payload has an id.
    """
    # Stored first, so that a payload of very many pages can be split over the tasks of the join.
    latest = stored(headers.where(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest")
                    .agg(F.max("id").alias("latest")), "latest")
    other = F.when(~F.col("id").eqNullSafe(F.col("latest")), F.col("latest"))
    return headers.join(latest, "payload_digest", "left").withColumn("refers_to", other).drop("latest")


def write_archives(pages: DataFrame, path: str, date: str, id: str = "page_id", url: str = "url", html: str = "html",
                   least_bytes: int = 0) -> None:
    """Write one record per page to compressed archives under the new folder ``path``.

    A null payload counts as empty.  ``date`` is the records' time stamp.
    """
    payload = whole_text(html)
    named = pages.select(F.col(id).alias("id"), F.regexp_replace(F.coalesce(F.col(url), F.lit("")), r"[\r\n]", "").alias("url"),
                         payload.alias("payload"), payload_digest(payload).alias("payload_digest"))
    headers = stored(named.select("id", "payload_digest", F.octet_length("payload").alias("payload_bytes")).distinct(), "headers")
    refers = resolve_revisits(headers, least_bytes).select(
        F.col("id").alias("_id"), F.col("payload_digest").alias("_digest"), "refers_to")
    records = named.join(refers, F.col("id").eqNullSafe(F.col("_id")) & (F.col("payload_digest") == F.col("_digest")))
    revisit = F.col("refers_to").isNotNull()
    block = F.when(revisit, "").otherwise(F.concat(F.lit(HTTP_HEADER), "payload"))
    lines = [
        F.lit("WARC/1.1"), F.concat(F.lit("WARC-Type: "), F.when(revisit, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("id"))), F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), "url"), F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
        F.when(revisit, F.concat(F.lit("WARC-Refers-To: "), record_id(F.col("refers_to")))),
        F.when(revisit, f"WARC-Profile: {SAME_PAYLOAD}"), F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block))]
    # The text writer ends each row with the separator, which is how a record ends.
    records.select(F.concat(F.concat_ws(LINE, *lines), F.lit(LINE * 2), block)) \
        .write.option("lineSep", LINE * 2).option("compression", "gzip").text(path)


def _records(archive: bytes) -> Iterator[dict]:
    members = []
    while archive:
        member = zlib.decompressobj(wbits=31)
        members.append(member.decompress(archive))
        archive = member.unused_data
    data, at = b"".join(members), 0
    while (end := data.find(b"\r\n\r\n", at)) >= 0:
        fields = dict(line.split(": ", 1) for line in data[at:end].decode("utf-8").split(LINE)[1:])
        block = data[end + 4:end + 4 + int(fields["Content-Length"])]
        at = end + 4 + len(block) + 4
        payload = block.partition(b"\r\n\r\n")[2]
        yield {name: fields.get(field) for name, field in RECORD_FIELDS.items()} | {
            "payload": payload, "found_bytes": len(payload),
            "found_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode("ascii")}


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Every record under ``path``, with size and digest of the payload that it really holds.

    ``(record_id, record_type, url, payload_digest, refers_to, found_bytes, found_digest,
    payload)``; without ``payloads`` the last is null, which spares moving them.
    """
    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive in batch.column(0):
                rows, size = [], 0
                for record in _records(archive.as_py()):
                    rows.append(record if payloads else record | {"payload": None})
                    size += len(rows[-1]["payload"] or b"") + 500
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_pylist(rows, _SCHEMA)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, _SCHEMA)

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(parse, ", ".join(f"{name} string" for name in RECORD_FIELDS)
                            + ", found_bytes long, found_digest string, payload binary")


def archived_pages(pages: DataFrame, date: str, id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Archive the pages in the shared folder and describe each by what the archives then hold.

    ``(id, payload_bytes, payload_digest, record_type, refers_to)``; size and digest of a
    revisit are those of the response it refers to.
    """
    path = scratch_path(pages.sparkSession, "warc")
    write_archives(pages, path, date, id, url, html)
    kind = pages.schema[id].dataType
    page = F.regexp_extract("record_id", "^<urn:page:(.*)>$", 1)
    read = stored(read_archives(pages.sparkSession, path, payloads=False).select(
        F.when(page != "", page).cast(kind).alias(id), "record_id", "record_type", "refers_to", "found_bytes", "found_digest",
        F.regexp_replace("payload_digest", "^sha1:", "").alias("named_digest")), "records")
    responses = read.where("record_type = 'response'").select(
        id, "record_id", F.col("found_bytes").alias("payload_bytes"), F.col("found_digest").alias("payload_digest"), "record_type")
    # An id that is repeated with other payloads has several responses; the digest tells them apart.
    originals = stored(responses.dropDuplicates(["record_id", "payload_digest"])
                       .select(F.col(id).alias("_id"), "record_id", "payload_bytes", "payload_digest"), "originals")
    revisits = read.where("record_type = 'revisit'").select(
        id, "record_type", F.col("refers_to").alias("record_id"), F.col("named_digest").alias("payload_digest"))
    return responses.select(id, "payload_bytes", "payload_digest", "record_type", F.lit(None).cast(kind).alias("refers_to")) \
        .unionByName(revisits.join(originals, ["record_id", "payload_digest"])
                     .select(id, "payload_bytes", "payload_digest", "record_type", F.col("_id").alias("refers_to")))
