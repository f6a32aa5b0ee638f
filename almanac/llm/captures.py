"""Web archives (WARC) with a two-level capture index.

``write_archive`` stores one record per page in compressed WARC files.  Of pages with equal
payloads one record holds the payload; the others are revisits that refer to it.

The index finds records by URL.  Its keys begin with the reversed host
(``com,example,www)/path``), so pages of one site lie together.  All keys are sorted into
compressed blocks, and a sparse directory holds the first key of each block.  A lookup
searches the directory by halving, reads the block, searches that too, and then reads just
the bytes of the record.

Files are written and read by the tasks themselves, through ``pyarrow.fs``, so the archive
has to lie in a folder that all executors share.  A task that is run again writes new files,
and the index only knows those of the run that counted.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import json
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from almanac.sources.storage import ScratchTables, job_root, new_version_name
from almanac.sources.tables import table_path

#: Captures in one compressed block of the index.
BLOCK_LINES = 3000
#: Size from which on a task begins another WARC file.
FILE_BYTES = 1_000_000_000
#: Stretch of a WARC file whose records are read in one go, in bytes.
READ_BYTES = 16_000_000

RECORD_ID = "urn:capture:"
GZIP = 31  # zlib's name for gzip members
ORIGIN = r"^(?:[A-Za-z][A-Za-z0-9+.\-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)(:[0-9]*)?"

PLACE = "file string, start long, size long"
SHARD = "first_key string, blocks string, directory string, bytes long"
CAPTURE = "id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long"


def url_key(url: Column) -> Column:
    """Index key of a URL: its host reversed and in lower case, then the rest without fragment; empty for null."""
    text = F.coalesce(url, F.lit(""))
    host = F.array_join(F.reverse(F.split(F.lower(F.regexp_extract(text, ORIGIN, 1)), r"\.")), ",")
    rest = F.regexp_replace(F.regexp_replace(text, ORIGIN, ""), "(?s)#.*", "")
    return F.when(text.rlike(ORIGIN), F.concat(host, F.regexp_extract(text, ORIGIN, 2), F.lit(")"), rest)).otherwise(rest)


def digest_of(payload: bytes) -> str:
    """SHA-1 in base 32, as archives name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def make_record(capture: int | None, url: str | None, payload: bytes, first: int | None, date: str) -> bytes:
    """One compressed record: the whole response, or a revisit of ``first`` without its payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if first is not None else http + payload
    fields = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": f"<{RECORD_ID}{'' if capture is None else capture}>",
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if url is not None:
        # White space and control characters would end the field.
        fields["WARC-Target-URI"] = "".join(c if c.isprintable() and c != " " else quote(c) for c in url)
    if first is not None:
        fields["WARC-Refers-To"] = f"<{RECORD_ID}{first}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    packer = zlib.compressobj(wbits=GZIP)
    return packer.compress(b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (head.encode(), block)) + packer.flush()


def parse_record(data: bytes) -> tuple[dict[str, str], bytes | None, int]:
    """Fields of a compressed record, its payload (None for a revisit) and the payload's whole length."""
    raw = zlib.decompress(data, GZIP)
    head, rest = raw.split(b"\r\n\r\n", 1)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    if fields["WARC-Type"] == "revisit":
        return fields, None, int(dict(x.split(b": ", 1) for x in http.split(b"\r\n")[1:])[b"Content-Length"])
    if f"sha1:{digest_of(payload)}" != fields["WARC-Payload-Digest"]:
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return fields, payload, len(payload)


def _number(record_id: str | None) -> int | None:
    digits = (record_id or "").strip("<>").removeprefix(RECORD_ID)
    return int(digits) if digits else None


def _new_file(folder: str, kind: str, part: int = 0):
    """Opens a file for this run of this task; its name tells it from those of earlier runs."""
    task = TaskContext.get()
    name = f"{folder}/{task.partitionId():06d}-{part}-{task.taskAttemptId()}.{kind}"
    files, path = FileSystem.from_uri(name)
    files.create_dir(path.rsplit("/", 1)[0])
    return name, files.open_output_stream(path, compression=None)


def read_range(name: str, start: int, size: int) -> bytes:
    """``size`` bytes of a file from ``start`` on."""
    source = _open(name)
    source.seek(start)
    return source.read(size)


@lru_cache(maxsize=8)
def _open(name: str):
    files, path = FileSystem.from_uri(name)
    return files.open_input_file(path)


def _write_records(folder: str, date: str, file_bytes: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, at, part = None, "", 0, 0
        try:
            for batch in batches:
                places = []
                for row in zip(*(batch.column(c) for c in ("id", "url", "html", "first"))):
                    capture, url, html, first = (x.as_py() for x in row)
                    if out is None or at >= file_bytes:
                        if out is not None:
                            out.close()
                        name, out = _new_file(folder, "warc.gz", part)
                        at, part = 0, part + 1
                    record = make_record(capture, url, html.encode(), first, date)
                    out.write(record)
                    places.append((name, at, len(record)))
                    at += len(record)
                columns = [pa.array([p[k] for p in places], t) for k, t in enumerate((pa.string(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([batch.column("key"), *columns], ["key", "file", "start", "size"])
        finally:
            if out is not None:
                out.close()

    return run


def _write_index(folder: str, block_lines: int):
    """Writes the sorted captures of a task as blocks, and their directory beside them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, lines, directory, at, total = "", None, [], [], 0, 0

        def flush() -> None:
            nonlocal at
            packer = zlib.compressobj(wbits=GZIP)
            data = packer.compress("\n".join(map(json.dumps, lines)).encode()) + packer.flush()
            out.write(data)
            directory.append([lines[0][0], at, len(data)])
            at += len(data)
            lines.clear()

        for batch in batches:
            for line in zip(*(batch.column(c).to_pylist() for c in ("key", "file", "start", "size"))):
                if out is None:
                    name, out = _new_file(folder, "index.gz")
                lines.append(line)
                total += line[3]
                if len(lines) == block_lines:
                    flush()
        if out is None:
            return
        if lines:
            flush()
        out.close()
        listed, out = _new_file(folder, "directory")
        out.write("\n".join(map(json.dumps, directory)).encode())
        out.close()
        yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (directory[0][0], name, listed, total)], ["first_key", "blocks", "directory", "bytes"])

    return run


def write_archive(
    pages: DataFrame, folder: str, least_bytes: int = 0, block_lines: int = BLOCK_LINES, file_bytes: int = FILE_BYTES
) -> str:
    """Writes ``pages`` (page_id, url, html) as a new archive under ``folder``; returns its path.

    Of pages with equal payloads of at least ``least_bytes`` bytes, that with the smallest
    page_id is a response and the others are revisits of it; smaller payloads are always
    responses.  Null html counts as empty and a null URL has an empty key.  Null ids never
    stand for others and are all responses if no id is known for their payload; rows that
    repeat the smallest id are responses too.  Other columns are ignored.
    """
    spark = pages.sparkSession
    root = f"{folder.rstrip('/')}/{new_version_name()}"
    tables = ScratchTables(spark, f"{root}/work")
    html = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long").alias("id"), "url", url_key(F.col("url")).alias("key"), html.alias("html"), F.unhex(F.sha1(html)).alias("digest"))
    # Digests are compared without the pages, so a payload that many pages share is no burden.
    small = tables.store(rows.where(F.octet_length("html") >= least_bytes).select("id", "digest"))
    first = small.groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1 and first is not null")
    again = tables.store(small.join(first, "digest").where(~F.col("id").eqNullSafe(F.col("first"))).select(F.col("id").alias("again"), F.col("digest").alias("payload"), "first").distinct())
    marked = rows.join(again, F.col("id").eqNullSafe(F.col("again")) & (F.col("digest") == F.col("payload")), "left").select("id", "url", "key", "html", "first")

    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    captures = tables.store(marked.mapInArrow(_write_records(f"{root}/records", date, file_bytes), f"key string, {PLACE}"))
    ordered = captures.repartitionByRange("key", "file", "start").sortWithinPartitions("key", "file", "start")
    shards = ordered.mapInArrow(_write_index(f"{root}/index", block_lines), SHARD)
    shards.write.parquet(f"{root}/shards")
    tables.drop()
    return root


@lru_cache(maxsize=200)
def _directory(name: str) -> tuple[list[str], list[tuple[int, int]]]:
    """First keys and places of the blocks that one directory lists."""
    files, path = FileSystem.from_uri(name)
    with files.open_input_stream(path, compression=None) as source:
        rows = [json.loads(line) for line in source.read().split(b"\n")]
    return [r[0] for r in rows], [(r[1], r[2]) for r in rows]


def _around(first_keys: list[str], key: str) -> range:
    """Numbers of the sorted parts that may hold ``key``, given the first key of each."""
    return range(max(0, bisect_left(first_keys, key) - 1), bisect_right(first_keys, key))


def _find_blocks(shards: list[tuple[str, str, str, int]]):
    first_keys = [s[0] for s in shards]

    def places(keys: list[str]) -> Iterator[tuple[str, str, int, int]]:
        for key in keys:
            for n in _around(first_keys, key):
                inner, blocks = _directory(shards[n][2])
                for k in _around(inner, key):
                    yield key, shards[n][1], *blocks[k]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in places(batch.column("key").to_pylist()):
                rows.append(row)
                if len(rows) == 10_000:  # a key with very many captures fills many blocks
                    yield _batch(rows, ["key", "file", "start", "size"])
                    rows = []
            yield _batch(rows, ["key", "file", "start", "size"])

    return run


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    types = [pa.string(), pa.string(), pa.int64(), pa.int64()][-len(names) :]
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)


def _find_captures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Places of the records that the asked keys have in each block; rows of one block follow each other."""
    last, lines = None, []
    for batch in batches:
        found = []
        for key, *block in zip(*(batch.column(c).to_pylist() for c in ("key", "file", "start", "size"))):
            if block != last:
                last, lines = block, zlib.decompress(read_range(*block), GZIP).split(b"\n")
            low = bisect_left(lines, key, key=lambda line: json.loads(line)[0])
            for line in lines[low:]:
                at, *place = json.loads(line)
                if at != key:
                    break
                found.append(tuple(place))
        yield _batch(found, ["file", "start", "size"])


def _read_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]
    types = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    for whole in batches:
        for at in range(0, whole.num_rows, 200):
            rows = []
            for place in zip(*(whole.slice(at, 200).column(c).to_pylist() for c in ("file", "start", "size"))):
                fields, payload, size = parse_record(read_range(*place))
                digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                rows.append((_number(fields["WARC-Record-ID"]), fields.get("WARC-Target-URI"), size, digest, fields["WARC-Type"], _number(fields.get("WARC-Refers-To")), payload))
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate(types)], names)


def read_captures(urls: DataFrame, archive: str) -> DataFrame:
    """All records of ``archive`` for the URLs in column ``url``, each once however often it is asked for.

    Gives ``id``, ``url``, ``payload_bytes``, ``payload_digest``, ``record_type``,
    ``refers_to`` and ``payload``.  A revisit has no payload of its own (null), but tells the
    length and digest of the one it refers to.  URLs that differ only in scheme, user, case
    of the host or fragment share a key and are found together; unknown URLs give no rows.
    """
    spark = urls.sparkSession
    # One row for each file of the index, of which there are as many as tasks that wrote it.
    shards = sorted(tuple(r) for r in spark.read.schema(SHARD).parquet(f"{archive}/shards").collect())
    keys = urls.select(url_key(F.col("url")).alias("key")).distinct()
    blocks = keys.mapInArrow(_find_blocks(shards), f"key string, {PLACE}")
    # Places are small however much lies behind them, so the archive's size sets the number of tasks.
    tasks = max(spark.sparkContext.defaultParallelism, sum(s[3] for s in shards) // READ_BYTES)
    blocks = blocks.repartition(tasks, "file", "start").sortWithinPartitions("file", "start", "key")
    places = blocks.mapInArrow(_find_captures, PLACE)
    stretch = F.floor(F.col("start") / READ_BYTES)
    places = places.repartition(tasks, "file", stretch).sortWithinPartitions("file", "start")
    return places.mapInArrow(_read_records, f"{CAPTURE}, payload binary")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archives the pages of ``folder`` and reads every record back through the index."""
    pages = spark.read.parquet(table_path(folder, "pages"))
    archive = write_archive(pages, job_root(spark, "captures", folder))
    found = read_captures(pages, archive)
    return found.select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
