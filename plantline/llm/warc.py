"""Web archives: written, normalised to one gzip member a record, and read by offset."""

from __future__ import annotations

import gzip
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plantline.llm.files import file_list, open_store, task_count
from plantline.llm.frames import fresh_folder, stored

#: Bytes copied at once, and compressed bytes that one task reads back.
CHUNK = 1 << 20
TASK_BYTES = 32 << 20

#: Payloads shorter than this are always stored in full.
SHORTEST_REVISIT = 100

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

LINE = "\r\n"


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))


def archive_records(pages: DataFrame, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """One WARC record a page, as text column ``record`` without the closing empty lines.

    The payload is the html in UTF-8, NULL read as empty, behind a short HTTP
    header that states its length. Of equal payloads of at least 100 bytes the
    page with the smallest page_id gives a response record, and the others give
    revisit records that refer to it and leave the payload out. Rows that repeat
    that page_id are responses too. A NULL page_id leaves the record's id empty
    and comes after all others: such a page is a revisit if a page with an id has
    its payload, and else a response. White space and control characters in an
    address become %20; a page without one has an empty target.
    """
    payload = F.coalesce("html", F.lit(""))
    digested = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"), F.octet_length(payload).alias("size")
    )
    copied = stored(
        digested.filter(F.col("size") >= SHORTEST_REVISIT)
        .groupBy("digest")
        .agg(F.min("page_id").alias("first_page"), F.count("*").alias("n"))
        .filter("n > 1")
        .select("digest", "first_page"),
        "copied-payloads",
    )
    rows = digested.join(copied, "digest", "left")
    revisits = F.col("first_page").isNotNull() & ~F.col("first_page").eqNullSafe(F.col("page_id"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{LINE}Content-Type: text/html; charset=utf-8{LINE}Content-Length: "),
        F.col("size").cast("string"),
        F.lit(LINE * 2),
    )
    body = F.when(revisits, http).otherwise(F.concat(http, F.col("payload")))
    reference = F.concat(
        F.lit("WARC-Refers-To: "), _record_id(F.col("first_page")), F.lit(f"{LINE}WARC-Profile: {REVISIT_PROFILE}{LINE}")
    )
    header = F.concat(
        F.lit(f"WARC/1.1{LINE}WARC-Type: "),
        F.when(revisits, "revisit").otherwise("response"),
        F.lit(f"{LINE}WARC-Record-ID: "),
        _record_id(F.col("page_id")),
        F.lit(f"{LINE}WARC-Date: {date}{LINE}WARC-Target-URI: "),
        F.regexp_replace(F.coalesce("url", F.lit("")), r"[\s\p{Cntrl}]", "%20"),
        F.lit(f"{LINE}WARC-Payload-Digest: sha256:"),
        F.col("digest"),
        F.lit(LINE),
        F.when(revisits, reference).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{LINE}Content-Length: "),
        F.octet_length("body").cast("string"),
        F.lit(LINE * 2),
    )
    return rows.withColumn("body", body).select(F.concat(header, F.col("body")).alias("record"))


def write_archives(records: DataFrame, folder: str) -> None:
    """Writes records as gzip files of one stream each, the closing empty lines behind every record."""
    records.select("record").write.option("lineSep", LINE * 2).option("compression", "gzip").text(folder)


def _read_header(stream) -> list[bytes]:
    """Header lines up to the empty line; nothing at the end of the stream."""
    lines = []
    while (line := stream.readline()) not in (b"", b"\r\n"):
        lines.append(line)
    return lines


def _field(lines: list[bytes], name: str) -> str:
    """Value of a header field, or an empty string."""
    wanted = name.lower().encode() + b":"
    return next((line[len(wanted) :].strip().decode() for line in lines if line.lower().startswith(wanted)), "")


def _members(stream, out) -> Iterator[tuple[str, int, int]]:
    """Copies each record into a gzip member of its own; gives its id, offset and length."""
    offset = 0
    while True:
        header = _read_header(stream)
        if not header:
            if not stream.peek(1):
                return
            continue
        packer = zlib.compressobj(wbits=31)
        length = out.write(packer.compress(b"".join(header) + b"\r\n"))
        left = int(_field(header, "Content-Length"))
        while left:
            part = stream.read(min(left, CHUNK))
            if not part:
                raise EOFError("the archive ends within a record")
            left -= len(part)
            length += out.write(packer.compress(part))
        length += out.write(packer.compress(b"\r\n\r\n") + packer.flush())
        yield _field(header, "WARC-Record-ID"), offset, length
        offset += length


def normalise_archives(spark: SparkSession, source: str, target: str) -> DataFrame:
    """Rewrites gzip archives so that every record can be read on its own.

    Each file under ``source`` is inflated once, as a stream, whether it is one
    gzip member or many. Its records become members of a new file in ``target``.
    The offset index is stored beside them, in ``target``/index, and returned:
    ``archive``, ``record_id``, ``offset``, ``length``. Memory doesn't grow with
    files or records. Every attempt of a task writes a file of its own, and only
    those of attempts that succeeded are in the index.
    """
    files = file_list(spark, source, "*.gz")
    dealt = files.repartitionByRange(max(1, files.count()), "path")
    store, root = open_store(target)
    store.create_dir(root)

    def rewritten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                archive = f"{target}/{uuid.uuid4().hex}.warc.gz"
                (store_in, inner), (store_out, outer) = open_store(path), open_store(archive)
                with (
                    store_in.open_input_stream(inner, compression=None) as packed,
                    gzip.GzipFile(fileobj=packed) as stream,
                    store_out.open_output_stream(outer, compression=None) as out,
                ):
                    entries = list(_members(stream, out))
                ids, offsets, lengths = zip(*entries) if entries else ((), (), ())
                yield pa.record_batch(
                    {
                        "archive": pa.array([archive] * len(ids), pa.string()),
                        "record_id": pa.array(ids, pa.string()),
                        "offset": pa.array(offsets, pa.int64()),
                        "length": pa.array(lengths, pa.int64()),
                    }
                )

    index = dealt.mapInArrow(rewritten, "archive string, record_id string, offset bigint, length bigint")
    index.write.parquet(f"{target}/index")
    return spark.read.schema(index.schema).parquet(f"{target}/index")


def read_records(index: DataFrame) -> DataFrame:
    """Reads the indexed records: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``.

    Length and digest are those of the full payload: measured on responses, and
    as stated in the header of revisits.
    """
    spark = index.sparkSession
    total = index.agg(F.sum("length")).first()[0] or 0
    dealt = index.repartitionByRange(task_count(spark, total, TASK_BYTES), "archive", "offset")

    def parsed(member: bytes) -> tuple[int | None, int, str, str, int | None]:
        header, _, block = gzip.decompress(member).partition(b"\r\n\r\n")
        lines = header.split(b"\r\n")
        http, _, payload = block[: int(_field(lines, "Content-Length"))].partition(b"\r\n\r\n")
        number = lambda name: int(value) if (value := _field(lines, name)[10:-1]) else None
        kind = _field(lines, "WARC-Type")
        if kind == "revisit":
            size = int(_field(http.split(b"\r\n"), "Content-Length"))
            digest = _field(lines, "WARC-Payload-Digest").removeprefix("sha256:")
        else:
            size, digest = len(payload), hashlib.sha256(payload).hexdigest()
        return number("WARC-Record-ID"), size, digest, kind, number("WARC-Refers-To")

    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, file = None, None
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                rows = []
                for entry in batch.slice(start, 1000).to_pylist():
                    if entry["archive"] != opened:
                        opened = entry["archive"]
                        store, path = open_store(opened)
                        file = store.open_input_file(path)
                    rows.append(parsed(file.read_at(entry["length"], entry["offset"])))
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)

    return dealt.sortWithinPartitions("archive", "offset").mapInArrow(
        read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"
    )


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archives the pages in the shared checkpoint folder, normalises the files and reads them back."""
    spark = pages.sparkSession
    folder = fresh_folder(spark, "archives")
    write_archives(archive_records(pages), f"{folder}/streams")
    return read_records(normalise_archives(spark, f"{folder}/streams", f"{folder}/records"))
