"""WARC archives written and read as tables of payload chunks.

A payload travels as rows of (record, chunk number, bytes), so no step has to
hold an oversized one. On disk each chunk is a WARC record of its own: the
first has the page's headers, later ones are ``continuation`` records, which
is how the format splits long payloads. Spark's text writer stores the
records (the blank lines that end a record are its line separator), and the
text reader streams them back, so archives can be on any storage that Spark
reaches. Files are compressed whole and therefore read in order by one task
each; while reading, a running SHA-256 goes along with the chunks.

A payload that an earlier record already holds is written as a ``revisit``
record without content, which refers to that record.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm.words import bound_batches
from crowdlens.operators.lookup import salted_join
from crowdlens.session import storage_root

RECORD_END = "\r\n\r\n"
CHUNK_BYTES = 1 << 20
MIN_REVISIT_BYTES = 100
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URN = "urn:crawl:page:"
CHUNK_SCHEMA = ("record_id bigint, chunk_no int, data binary, is_last boolean, payload_bytes bigint, "
                "payload_digest string, record_type string, refers_to bigint")


def write_archives(records: DataFrame, path: str, chunk_bytes: int = CHUNK_BYTES,
                   min_revisit_bytes: int = MIN_REVISIT_BYTES) -> None:
    """Write one logical WARC record per row of ``records`` under ``path``.

    ``records`` has record_id (bigint, unique), url and payload (string or
    binary). A null payload is stored as an empty one, a null URL as an
    absent header. A record without identifier keeps its content. Among equal payloads of at least ``min_revisit_bytes``
    the smallest record_id keeps the content and the others refer to it.
    """
    payload = F.coalesce(F.col("payload").cast("binary"), F.lit(b""))
    rows = records.select("record_id", "url", payload.alias("payload"))
    sized = rows.select("*", F.octet_length("payload").cast("bigint").alias("bytes"),
                        F.sha2("payload", 256).alias("digest"))
    originals = (sized.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
                 .agg(F.min("record_id").alias("original"), F.count(F.lit(1)).alias("copies"))
                 .where("copies > 1").select("digest", "original"))
    # A page copied all over the crawl is one hot digest.
    linked = salted_join(sized, originals, ["digest"], "record_id")
    refers = F.when(F.col("original") != F.col("record_id"), F.col("original"))
    linked = linked.withColumn("refers_to", refers)
    content = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    last = F.greatest(F.ceil(F.octet_length(content) / chunk_bytes), F.lit(1)) - 1
    pieces = F.transform(F.sequence(F.lit(0).cast("bigint"), last),
                         lambda i: F.substring(content, (i * chunk_bytes + 1).cast("int"), F.lit(chunk_bytes)))
    chunks = linked.select("record_id", "url", "bytes", "digest", "refers_to", last.alias("last"),
                           F.posexplode(pieces).alias("no", "data"))
    urn = F.concat(F.lit(f"<{_URN}"), F.coalesce(F.col("record_id").cast("string"), F.lit("")))
    first, revisit = F.col("no") == 0, F.col("refers_to").isNotNull()

    def line(name: str, value, when=None):
        text = F.concat(F.lit(f"\r\n{name}: "), value)
        return F.coalesce(text if when is None else F.when(when, text), F.lit(""))

    http = F.when(first & ~revisit, F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("bytes").cast("string"), F.lit("\r\n\r\n"))).otherwise(F.lit(""))
    header = F.concat(
        F.lit("WARC/1.1"),
        line("WARC-Type", F.when(~first, "continuation").when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", F.concat(urn, F.when(first, ">").otherwise(
            F.concat(F.lit(":"), F.col("no").cast("string"), F.lit(">"))))),
        line("WARC-Date", F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        line("WARC-Target-URI", F.regexp_replace("url", r"[\x00-\x20\x7F]", ""), first),
        line("WARC-Payload-Digest", F.concat(F.lit("sha256:"), F.col("digest")), first),
        line("WARC-Payload-Length", F.col("bytes").cast("string"), first),
        line("WARC-Profile", F.lit(_PROFILE), revisit),
        line("WARC-Refers-To", F.concat(F.lit(f"<{_URN}"), F.col("refers_to").cast("string"), F.lit(">"))),
        line("WARC-Segment-Number", (F.col("no") + 1).cast("string"), F.col("last") > 0),
        line("WARC-Segment-Origin-ID", F.concat(urn, F.lit(">")), ~first),
        line("Content-Type", F.lit("application/http; msgtype=response"), first),
        line("Content-Length", (F.octet_length(http) + F.octet_length("data")).cast("string")),
        F.lit("\r\n\r\n"), http)
    (chunks.select(F.concat(header.cast("binary"), F.col("data")).cast("string").alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path))


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunk rows of the archive files that this task reads, in file order."""
    end = RECORD_END.encode()
    names = [c.split()[0] for c in CHUNK_SCHEMA.split(", ")]
    types = [pa.int64(), pa.int32(), pa.binary(), pa.bool_(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    out, held = [], 0
    now = ""                   # file being read
    fields: dict = {}          # headers of the open record
    data, want = bytearray(), -1
    record: dict = {}          # the logical record that chunks add to

    def number(urn: str | None) -> int | None:
        digits = (urn or "").strip("<>").removeprefix(_URN).split(":")[0]
        return int(digits) if digits else None

    def close() -> None:
        """Turn the open WARC record into a chunk row."""
        nonlocal record, held
        if fields["WARC-Type"] != "continuation":
            record = {"id": number(fields["WARC-Record-ID"]), "no": 0, "sha": hashlib.sha256(), "bytes": 0,
                      "length": int(fields["WARC-Payload-Length"]),
                      "digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
                      "type": fields["WARC-Type"], "refers": number(fields.get("WARC-Refers-To"))}
        elif record.get("id") != number(fields["WARC-Segment-Origin-ID"]):
            raise ValueError(f"{now}: continuation without its first part")
        body = bytes(data)
        if fields["WARC-Type"] == "response":
            body = body.partition(b"\r\n\r\n")[2]  # without the HTTP headers
        record["sha"].update(body)
        record["bytes"] += len(body)
        revisit = record["refers"] is not None
        last = revisit or record["bytes"] == record["length"]
        digest = record["digest"] if revisit else record["sha"].hexdigest()
        if last and digest != record["digest"]:
            raise ValueError(f"{now}: payload of record {record['id']} differs from its digest")
        out.append((record["id"], record["no"], body, last, record["length"] if revisit else record["bytes"],
                    digest, record["type"], record["refers"]))
        record["no"] += 1
        held += len(body)

    def flush() -> pa.RecordBatch:
        nonlocal out, held
        rows, out, held = out, [], 0
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    for batch in batches:
        for file, piece in zip(batch["file"].to_pylist(), batch["piece"]):
            if file != now:
                if len(data) < want:
                    raise ValueError(f"{now}: the last record is cut off")
                now, want, data, record = file, -1, bytearray(), {}
            piece = piece.as_py()
            if want < 0:       # a header block
                if not piece.strip():
                    continue   # what is left of the blank lines between records
                lines = piece.decode().lstrip("\r\n").split("\r\n")
                if lines[0] != "WARC/1.1":
                    raise ValueError(f"{now}: no WARC record where one should begin")
                fields = dict(x.split(": ", 1) for x in lines[1:])
                want, data = int(fields["Content-Length"]), bytearray()
                continue
            data += piece
            if len(data) < want:
                data += end    # the separator was part of the payload
            if len(data) >= want:
                del data[want:]
                close()
                want = -1
                if held > CHUNK_BYTES or len(out) >= 1000:
                    yield flush()
    if len(data) < want:
        raise ValueError(f"{now}: the last record is cut off")
    if out:
        yield flush()


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The chunk table of the archives under ``path``.

    Bytes and digest are those of the payload up to and with the chunk, so
    the row with ``is_last`` has them for the whole payload. A revisit is one
    empty chunk with the size and digest of the payload it stands for.
    Damaged archives raise an error; an empty folder gives no rows.
    """
    bound_batches(spark)
    pieces = (spark.read.option("lineSep", RECORD_END).text(path)
              .select(F.col("_metadata.file_path").alias("file"), F.col("value").cast("binary").alias("piece")))
    return pieces.mapInArrow(_parse, CHUNK_SCHEMA)


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every crawled page, then list the records found in the archives."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    path = f"{storage_root(spark)}/archives/{uuid.uuid4().hex}"
    write_archives(pages.select(F.col("page_id").alias("record_id"), "url", F.col("html").alias("payload")), path)
    return (read_chunks(spark, path).where("is_last")
            .select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"))
