"""Web archives (WARC) compressed with Zstandard, one frame for each record.

An archive begins with a skippable frame that holds a compression dictionary, so records of a
few kilobytes compress as if they stood together and can still be read one by one. Pages whose
payload another page has too are written as ``revisit`` records, which name that page's record
and carry no payload.

Writing and reading run in tasks, one archive in each, with one record in memory at a time
beside the rows of a batch.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.token_files import open_store
from clicktrail.operators.joins import join_sized_keys
from clicktrail.session import Scratch

#: First bytes of the frame that holds the dictionary, of other frames to skip (their last half
#: byte differs), and of compressed data.
DICTIONARY, SKIPPED, COMPRESSED = bytes.fromhex("5d2a4d18"), bytes.fromhex("2a4d18"), bytes.fromhex("28b52ffd")
#: Bytes of an archive's first payloads that its dictionary is made from, and the dictionary's size.
SAMPLE, DICTIONARY_SIZE = 2_000_000, 64_000
#: Bytes that are read at once, and bytes of payload in one batch of rows.
CHUNK, BATCH = 1 << 16, 16_000_000

VERSION = "WARC/1.1"
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: The upper half of record ids; the lower half is the page's id. Pages without one share the other.
WITH_ID, WITHOUT_ID = 0x77617263_7061_8000, 0x77617263_7061_8001

READ_SCHEMA = (
    "file string, position bigint, page_id bigint, url string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary, problem string"
)


def record_id(page_id: int | None) -> str:
    high, low = (WITHOUT_ID, 0) if page_id is None else (WITH_ID, page_id % 2**64)
    return f"<{uuid.UUID(int=high << 64 | low).urn}>"


def page_id(record: str | None) -> int | None:
    """The page's id in a record's id; null for records of other origin."""
    found = re.fullmatch(r"<urn:uuid:([0-9a-f-]{36})>", record or "")
    number = uuid.UUID(found[1]).int if found else 0
    low = number % 2**64
    return low - (low >> 63 << 64) if number >> 64 == WITH_ID else None


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


@dataclass
class Record:
    """One archived page; ``payload`` is null where another record has it."""

    id: str | None
    kind: str
    url: str | None = None
    refers_to: str | None = None
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None
    fields: dict[str, str] = field(default_factory=dict)

    def to_bytes(self, date: str) -> bytes:
        block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {self.payload_bytes}\r\n\r\n".encode()
        block += self.payload or b""
        fields = {
            "WARC-Type": self.kind,
            "WARC-Record-ID": self.id,
            "WARC-Date": date,
            "WARC-Target-URI": self.url and quote(self.url, safe="%/:=&?~#+!$,;'@()*[]|"),
            "WARC-Refers-To": self.refers_to,
            "WARC-Profile": REVISIT if self.kind == "revisit" else None,
            "WARC-Payload-Digest": f"sha1:{self.payload_digest}",
            "Content-Type": "application/http;msgtype=response",
            "Content-Length": str(len(block)),
        }
        head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
        return f"{VERSION}\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    """Header fields by lower-case name; a line without a colon is an error."""
    out = {}
    for line in head.decode("utf-8", "replace").split("\r\n"):
        name, colon, value = line.partition(":")
        if not colon or not name.strip():
            raise ValueError(f"no header field: {line[:80]!r}")
        out[name.strip().lower()] = value.strip()
    return out


def parse_record(data: bytes) -> Record:
    """The record in one frame. An error if its headers, lengths or digest don't hold."""
    head, gap, rest = data.partition(b"\r\n\r\n")
    version, _, head = head.partition(b"\r\n")
    if not re.fullmatch(rb"WARC/1\.[01]", version) or not gap:
        raise ValueError("no WARC header")
    fields = _fields(head)
    missing = {"warc-type", "warc-record-id", "warc-date", "content-length"} - set(fields)
    if missing:
        raise ValueError(f"no {', '.join(sorted(missing))}")
    length = fields["content-length"]
    if not re.fullmatch("[0-9]+", length) or len(rest) != int(length) + 4 or rest[-4:] != b"\r\n\r\n":
        raise ValueError(f"content-length is {length}, but {len(rest) - 4} bytes follow")
    kind, payload, size = fields["warc-type"], rest[:-4], None
    if fields.get("content-type", "").startswith("application/http"):
        http, _, payload = payload.partition(b"\r\n\r\n")
        size = _fields(http.partition(b"\r\n")[2]).get("content-length")
        size = int(size) if size and re.fullmatch("[0-9]+", size) else None
    stated = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
    if kind == "revisit":
        payload = None
    elif size not in (None, len(payload)):
        raise ValueError(f"the payload should have {size} bytes and has {len(payload)}")
    elif stated and stated != digest(payload):
        raise ValueError("the payload doesn't match its digest")
    size = size if payload is None else len(payload)
    return Record(fields["warc-record-id"], kind, fields.get("warc-target-uri"), fields.get("warc-refers-to"), payload, size, stated, fields)


class Writer:
    """Writes one archive. The first records wait until there is enough to make a dictionary."""

    def __init__(self, path: str, date: str):
        store, inner = open_store(path)
        store.create_dir(inner.rpartition("/")[0], recursive=True)
        self.out, self.date = store.open_output_stream(inner, compression=None), date
        self.waiting: list[bytes] = []
        self.size, self.compressor = 0, None

    def add(self, record: Record) -> None:
        data = record.to_bytes(self.date)
        if self.compressor:
            self.out.write(self.compressor.compress(data))
            return
        self.waiting.append(data)
        self.size += len(data)
        if self.size >= SAMPLE:
            self._begin()

    def _begin(self) -> None:
        options = {"level": 3, "write_checksum": True, "write_content_size": True}
        try:
            made = zstandard.train_dictionary(DICTIONARY_SIZE, [w[:SAMPLE] for w in self.waiting], k=512, d=8)
            content = zstandard.ZstdCompressor(**options).compress(made.as_bytes())
            self.out.write(DICTIONARY + len(content).to_bytes(4, "little") + content)
            self.compressor = zstandard.ZstdCompressor(dict_data=made, **options)
        except zstandard.ZstdError:  # too few or too short records for a dictionary
            self.compressor = zstandard.ZstdCompressor(**options)
        for data in self.waiting:
            self.out.write(self.compressor.compress(data))
        self.waiting = []

    def close(self) -> None:
        if not self.compressor:
            self._begin()
        self.out.close()


def read_frames(path: str) -> Iterator[tuple[int, bytes]]:
    """Position and content of every frame of an archive, with the dictionary of its first."""
    store, inner = open_store(path)
    with store.open_input_stream(inner, compression=None) as f:
        held, at, decompressor = f.read(CHUNK), 0, zstandard.ZstdDecompressor()
        while held:
            if len(held) < 8:
                held += f.read(CHUNK)
            start = at
            if held[1:4] == SKIPPED and held[0] >> 4 == 5:
                size = 8 + int.from_bytes(held[4:8], "little")
                while len(held) < size and (more := f.read(max(size - len(held), CHUNK))):
                    held += more
                if len(held) < size:
                    raise ValueError(f"the frame at byte {start} is cut off")
                if not start and held[:4] == DICTIONARY:
                    content = held[8:size]
                    if content[:4] == COMPRESSED:
                        content = decompressor.decompressobj().decompress(content)
                    decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))
                held, at = held[size:], at + size
            else:
                frame, parts = decompressor.decompressobj(), []
                while True:
                    parts.append(frame.decompress(held))
                    at += len(held)
                    if frame.eof:
                        break
                    held = f.read(CHUNK)
                    if not held:
                        raise ValueError(f"the frame at byte {start} is cut off")
                held = frame.unused_data
                at -= len(held)
                yield start, b"".join(parts)
            held = held or f.read(CHUNK)


def read_records(path: str) -> Iterator[tuple[int, Record | None, str | None]]:
    """Position of every record of an archive with the record, or with what is wrong with it.

    After a frame that can't be decoded the next one can't be found, so it is the last.
    """
    try:
        for at, data in read_frames(path):
            try:
                yield at, parse_record(data), None
            except ValueError as e:
                yield at, None, str(e)
    except (ValueError, zstandard.ZstdError) as e:
        yield -1, None, str(e)


def with_first_pages(pages: DataFrame, least: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``html``, ``sha1`` and, where another page with the same html has a
    smaller id, that page's id as ``first``. Only html of ``least`` bytes or more is compared."""
    html = F.coalesce("html", F.lit(""))
    keyed = pages.select("page_id", F.sha1(html).alias("sha1"), F.octet_length(html).alias("size"))
    firsts = keyed.where(F.col("size") >= least).groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n"))
    firsts = Scratch(pages.sparkSession, "warc").store(firsts.where("n > 1"), "firsts")
    keyed = pages.select("page_id", "url", html.alias("html"), F.sha1(html).alias("sha1"))
    first = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")).alias("first")
    return join_sized_keys(keyed, firsts, ["sha1"], "n", "left").select("page_id", "url", "html", "sha1", first)


def write(pages: DataFrame, folder: str, least: int = 0) -> DataFrame:
    """Archive every row of ``pages`` (``page_id``, ``url``, ``html``) under ``folder``; returns the
    list of archives, ``file`` and ``n_records``, which is stored as the table ``files`` there.

    Of pages with the same html, of ``least`` bytes or more, the one with the smallest id has it
    and the others refer to it. Null html is empty. Rows that repeat the smallest id are all
    written whole. Rows without an id refer to another page too, but none refers to them. Other
    columns are not read. A task that is run again writes a new archive; only finished ones are
    listed.
    """
    date = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, writer, n = f"{folder}/{TaskContext.get().partitionId():05}-{uuid.uuid4().hex}.warc.zst", None, 0
        for batch in batches:
            for page, url, html, sha1, first in zip(*batch.columns):
                writer, payload, first = writer or Writer(path, date), html.as_buffer().to_pybytes(), first.as_py()
                record = Record(record_id(page.as_py()), "response", url.as_py(), None, payload, len(payload))
                record.payload_digest = base64.b32encode(bytes.fromhex(sha1.as_py())).decode()
                if first is not None:
                    record.kind, record.refers_to, record.payload = "revisit", record_id(first), None
                writer.add(record)
                n += 1
        if writer:
            writer.close()
            yield pa.record_batch([pa.array([path]), pa.array([n])], ["file", "n_records"])

    schema = "file string, n_records bigint"
    with_first_pages(pages, least).mapInArrow(save, schema).write.parquet(f"{folder}/files")
    return pages.sparkSession.read.schema(schema).parquet(f"{folder}/files")


def read(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Every record of the archives in column ``file``, with ``READ_SCHEMA``'s columns.

    ``page_id`` and ``refers_to`` are null for archives of other origin. A ``revisit`` has no
    ``payload``, but the size and digest of the one it refers to. ``problem`` says what is wrong with a
    record whose headers, lengths or digest don't hold; its other columns are null. Without
    ``payloads`` they are checked but not returned.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file in batch.column("file").to_pylist():
                out, size = [], 0
                for at, r, problem in read_records(file):
                    r = r or Record(None, None)
                    payload = r.payload if payloads else None
                    out.append((file, at, page_id(r.id), r.url, r.kind, page_id(r.refers_to), r.payload_bytes, r.payload_digest, payload, problem))
                    size += len(payload or b"") + 300
                    if size > BATCH:
                        yield batch_of(out)
                        out, size = [], 0
                if out:
                    yield batch_of(out)

    kinds = [pa.string(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary(), pa.string()]
    names = [c.split()[0] for c in READ_SCHEMA.split(", ")]
    batch_of = lambda out: pa.record_batch([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)
    listed = files.select("file")
    return listed.repartition(max(listed.count(), 1), "file").mapInArrow(rows, READ_SCHEMA)
