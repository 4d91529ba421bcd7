"""WARC archives: writing pages as records, and a reader that survives damage.

The reader checks every record: the compressed member's checksum, the version line, the
stated length and the block's digest.  Where a check fails, it searches for the next
place that passes them all, goes on from there and reports the bytes in between.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weaklabel.sources.blocks import file_blocks, located
from weaklabel.llm.tables import corpus_table, written
from weaklabel.session import run_folder

ARCHIVE_BYTES = 128 << 20
BLOCK_BYTES = 32 << 20
# Payloads from this size on are stored once; pages that repeat one refer to it.
REVISIT_BYTES = 1000
VERSION, MEMBER = b"WARC/1.", b"\x1f\x8b\x08"


def _record(kind: str, name: str, uri: str | None, refers: str | None, payload: bytes | None, size: int, digest: str) -> bytes:
    """One gzip member.  The HTTP header states the payload's full size in revisits as well."""
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode() + (payload or b"")
    head = {
        "WARC-Type": kind, "WARC-Record-ID": f"<urn:page:{name}>", "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", uri) if uri else None,
        "WARC-Refers-To": f"<urn:page:{refers}>" if refers else None, "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
    packer = zlib.compressobj(3, wbits=31)
    return packer.compress(b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str) -> list[str]:
    """Write columns (page_id, url, html) as archives below ``folder`` and return their paths.

    Of pages with equal payloads of at least ``REVISIT_BYTES`` bytes, the one with the
    largest id is a response and the others are revisits that refer to it.  Null html is
    an empty payload.  Rows that repeat both id and payload are alike, so all of those with the
    largest id are responses.  Only files of tasks that succeeded are returned.
    """
    size = F.coalesce(F.octet_length("html"), F.lit(0)).cast("long")
    rows = pages.select(F.col("page_id").cast("string").alias("name"), "page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                        size.alias("size"), F.sha1(F.encode(F.coalesce("html", F.lit("")), "UTF-8")).alias("digest"))
    repeated = written(rows.where(F.col("size") >= REVISIT_BYTES).groupBy("digest").agg(
        F.max("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-payloads")
    again = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    records = rows.join(repeated, "digest", "left").select(
        F.when(again, "revisit").otherwise("response").alias("kind"), "name", "url",
        F.when(again, F.col("first_id").cast("string")).alias("refers"), F.when(~again, F.col("html")).alias("html"), "size", "digest")

    def write(batches):
        task = TaskContext.get()
        system, top = located(folder)
        system.create_dir(top)
        names, file, room = [], None, 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                data = _record(*row[:4], row[4].encode() if row[4] is not None else None, *row[5:])
                if file is None or len(data) > room:
                    if file is not None:
                        file.close()
                    names.append(f"{task.partitionId():05d}-{len(names):04d}-{uuid.uuid4().hex}.warc.gz")
                    file, room = system.open_output_stream(f"{top}/{names[-1]}", compression=None), ARCHIVE_BYTES
                file.write(data)
                room -= len(data)
        if file is not None:
            file.close()
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string())], ["file"])

    return [f"{folder}/{r.file}" for r in written(records.mapInArrow(write, "file string"), "archive-names").collect()]


class _Bytes:
    """Random access to a file through one growing buffer."""

    def __init__(self, uri: str, start: int, size: int):
        system, path = located(uri)
        self.file, self.start, self.size, self.data = system.open_input_file(path), start, size, b""

    def upto(self, end: int) -> bool:
        """Have the buffer reach ``end``, or the end of the file."""
        have = self.start + len(self.data)
        if end > have and have < self.size:
            self.data += self.file.read_at(min(max(end - have, 1 << 20), self.size - have), have)
        return self.start + len(self.data) >= end

    def get(self, start: int, end: int) -> bytes:
        self.upto(end)
        return self.data[start - self.start : end - self.start]

    def forget(self, end: int) -> None:
        """Drop what stands before ``end`` once it is much."""
        if end - self.start > 1 << 24:
            self.data, self.start = self.data[end - self.start :], end

    def find(self, start: int) -> int:
        """Where the next member or version line may begin; the file's end if nowhere."""
        while True:
            if found := re.search(re.escape(MEMBER) + b"|" + re.escape(VERSION), memoryview(self.data)[max(0, start - self.start) :]):
                return max(start, self.start) + found.start()
            have = self.start + len(self.data)
            if have >= self.size:
                return self.size
            start = max(start, have - len(VERSION))
            self.upto(have + (1 << 20))


def _unpacked(source: _Bytes, at: int) -> tuple[bytes, int] | None:
    """A gzip member's content and end, or None if it is broken or cut short."""
    unpack, parts, end = zlib.decompressobj(31), [], at
    try:
        while not unpack.eof:
            if not (piece := source.get(end, end + (1 << 16))):
                return None
            parts.append(unpack.decompress(piece))
            end += len(piece)
    except zlib.error:
        return None
    return b"".join(parts), end - len(unpack.unused_data)


def _sound(digest: str, block: bytes) -> bool:
    """Whether a block has the stated SHA-1 digest, in hexadecimal or base32; others are not checked."""
    kind, _, stated = digest.partition(":")
    own = hashlib.sha1(block)
    known = {40: own.hexdigest().upper(), 32: base64.b32encode(own.digest()).decode()}
    return kind.lower() != "sha1" or known.get(len(stated), stated.upper()) == stated.upper()


def _head(text: bytes, at: int) -> tuple[dict[str, str], int, int] | None:
    """Headers of the record at a position, and where its block begins and ends."""
    split = text.find(b"\r\n\r\n", at)
    if split < 0 or not text.startswith(VERSION, at):
        return None
    head = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in text[at:split].decode("utf-8", "replace").split("\r\n")[1:])}
    if not re.fullmatch(r"\d{1,15}", length := head.get("content-length", "")):
        return None
    return head, split + 4, split + 4 + int(length)


def _checked(source: _Bytes, at: int) -> tuple[list[tuple[dict[str, str] | None, bytes | None]], int] | None:
    """Headers and block of every record of the member, or of the plain record, at a position, and
    its end; None if no record there passes all checks.  Bad records among a member's sound
    ones have neither headers nor block."""
    packed = source.get(at, at + 3) == MEMBER
    if packed:
        if (member := _unpacked(source, at)) is None:
            return None
        text, end = member
    else:
        text, reach = source.get(at, at + 4096), 4096
        while text.startswith(VERSION) and b"\r\n\r\n" not in text and len(text) == reach and reach < 1 << 20:
            reach *= 2
            text = source.get(at, at + reach)
        if (found := _head(text, 0)) is None:
            return None
        end = at + found[2] + 4
        text = source.get(at, end)
    records, place = [], 0
    while place < len(text):
        found = _head(text, place)
        if found and text[found[2] : found[2] + 4] == b"\r\n\r\n" and _sound(found[0].get("warc-block-digest", ""), block := text[found[1] : found[2]]):
            records.append((found[0], block))
            place = found[2] + 4
        elif not packed:
            return None
        else:
            if not records or records[-1][0] is not None:
                records.append((None, None))
            place = text.find(VERSION, place + 1)
            place = len(text) if place < 0 else place
    return (records, end) if any(head is not None for head, _ in records) else None


def salvage(uri: str, start: int, stop: int, size: int) -> Iterator[tuple[int, int, dict[str, str] | None, bytes | None]]:
    """Records (start, end, headers, block) that begin in [start, stop), and gaps, which have
    neither headers nor block.  Records of one compressed member share its start and end.  A part reports the gap that follows its last record, however
    far it reaches, so a later part keeps silent until its first record."""
    source, at, gap, silent = _Bytes(uri, start, size), start, None, start > 0
    while at < size:
        record = _checked(source, at)
        if record is None:
            gap = at if gap is None and not silent else gap
            at = source.find(at + 1)
            if silent and at >= stop:
                return
            continue
        if gap is not None:
            yield gap, at, None, None
        if at >= stop:
            return
        gap, silent = None, False
        for head, block in record[0]:
            yield at, record[1], head, block
        at = record[1]
        source.forget(at)
    if gap is not None:
        yield gap, size, None, None


def read_archives(spark: SparkSession, paths: list[str], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Rows (path, start, end, headers, block) of all sound records, and of quarantined gaps
    with null headers and block.

    Compressed archives are read in parts by many tasks, plain ones by one task each.
    """

    types = (pa.string(), pa.int64(), pa.int64(), pa.map_(pa.string(), pa.string()), pa.binary())
    table = lambda rows: pa.RecordBatch.from_arrays(
        [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], ["path", "start", "end", "headers", "block"])

    def read(batches):
        rows, held = [], 0
        for batch in batches:
            for path, size, start in zip(*(c.to_pylist() for c in batch.columns)):
                stop = min(size, start + block_bytes) if path.endswith(".gz") else size
                for a, b, head, block in salvage(path, start, stop, size):
                    rows.append((path, a, b, None if head is None else list(head.items()), block))
                    held += len(block or b"")
                    if held > 1 << 23 or len(rows) >= 1000:
                        yield table(rows)
                        rows, held = [], 0
        yield table(rows)

    return file_blocks(spark, paths, block_bytes, r"(?<!\.gz)$").mapInArrow(
        read, "path string, start bigint, end bigint, headers map<string,string>, block binary")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as archives, read them back, and describe every page's record."""
    folder = run_folder(spark, "archives")
    paths = write_archives(corpus_table(spark, data_dir, "pages"), folder)
    number = lambda header: F.nullif(F.regexp_extract(F.col("headers")[header], r"<urn:page:(-?\d+)>", 1), F.lit("")).cast("bigint")
    http = F.regexp_extract(F.decode(F.substring("block", 1, 200), "ISO-8859-1"), r"\r\nContent-Length: (\d+)\r\n", 1)
    return read_archives(spark, paths).where("headers is not null").select(
        number("warc-record-id").alias("page_id"), http.cast("bigint").alias("payload_bytes"),
        F.regexp_replace(F.col("headers")["warc-payload-digest"], "^sha1:", "").alias("payload_digest"),
        F.col("headers")["warc-type"].alias("record_type"),
        number("warc-refers-to").alias("refers_to"))
