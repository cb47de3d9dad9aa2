"""Token ids in compact binary files that can be decoded in parallel.

Ids are compressed by a range asymmetric numeral system (rANS) with one static frequency table
for the whole corpus. A file holds the documents of one range of ids, in ascending order:

    magic | frame | frame | ... | index | length of the index (8 bytes) | CRC-32 of it (4) | magic

A frame has up to ``LANES`` blocks of ``LENGTH`` tokens. Its blocks are independent rANS streams
whose output is interleaved: at every step each block in turn writes or reads at most one 32-bit
word. The index, a JSON text, has a checkpoint for each frame (byte offset, number of tokens,
CRC-32 of its bytes), from which any frame can be decoded alone, and every document's id and
number of tokens. The frequency table lies beside the files.
"""

from __future__ import annotations

import json
import os
import re
import uuid
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktrail.llm.bpe import Remembered, blocks, encode_texts, lists
from clicktrail.session import Scratch, shuffle_partitions

MAGIC = b"TOKRANS1"
LANES, LENGTH = 1024, 1024
#: Frequencies sum to 2 to this power; states stay in the range from LOW to LOW << 32.
SCALE = 18
LOW = np.uint64(1 << 31)
WORD_BITS = np.uint64(32)


class Frequencies:
    """A static rANS model: how often each token id occurs, scaled to ``2**SCALE``."""

    def __init__(self, scaled: np.ndarray):
        self.scaled = scaled.astype(np.uint64)
        self.begin = np.cumsum(self.scaled, dtype=np.uint64) - self.scaled
        self.symbol = np.repeat(np.arange(len(scaled), dtype=np.uint32), scaled)
        self.limit = self.scaled << np.uint64(31 - SCALE + 32)

    @classmethod
    def of(cls, counts: np.ndarray) -> Frequencies:
        """Scale counts; every id that occurs keeps a share. At most ``2**SCALE`` ids can."""
        total, whole = counts.sum(), 1 << SCALE
        if np.count_nonzero(counts) > whole:
            raise ValueError(f"more than {whole} different token ids")
        if not total:
            return cls(np.array([whole]))
        scaled = np.where(counts > 0, np.maximum(counts * whole // total, 1), 0)
        while (over := scaled.sum() - whole) != 0:  # settle the rounding on the frequent ids
            if over < 0:
                scaled[np.argmax(scaled)] -= over
            else:
                most = np.argsort(-scaled, kind="stable")[:over]
                scaled[most] -= scaled[most] > 1
        return cls(scaled)

    def encode(self, ids: np.ndarray) -> bytes:
        """One frame: the blocks' final states, then their interleaved words."""
        lanes = -(-len(ids) // LENGTH)
        state, words = np.full(lanes, LOW), []
        for step in range(min(LENGTH, len(ids)) - 1, -1, -1):
            s = ids[step::LENGTH]
            x, f = state[: len(s)], self.scaled[s]
            full = x >= self.limit[s]
            words.append((x[full] & np.uint64(0xFFFFFFFF)).astype("<u4")[::-1])
            x = np.where(full, x >> WORD_BITS, x)
            q = x // f
            state[: len(s)] = (q << np.uint64(SCALE)) + (x - q * f) + self.begin[s]
        return state.astype("<u8").tobytes() + np.concatenate(words)[::-1].tobytes()

    def decode(self, frame: bytes, n: int) -> np.ndarray:
        """The ``n`` token ids of a frame."""
        lanes = -(-n // LENGTH)
        state = np.frombuffer(frame, "<u8", lanes).astype(np.uint64)
        words, at = np.frombuffer(frame, "<u4", offset=8 * lanes), 0
        ids, mask = np.empty(n, np.uint32), np.uint64((1 << SCALE) - 1)
        for step in range(min(LENGTH, n)):
            row = ids[step::LENGTH]
            x = state[: len(row)]
            slot = x & mask
            row[:] = s = self.symbol[slot]
            x = self.scaled[s] * (x >> np.uint64(SCALE)) + slot - self.begin[s]
            low = np.flatnonzero(x < LOW)
            x[low] = x[low] << WORD_BITS | words[at : at + len(low)]
            at += len(low)
            state[: len(row)] = x
        return ids


def open_store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a folder or file, from a plain path or a URI."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


class Writer:
    """Writes one file, frame by frame."""

    def __init__(self, folder: str, name: str, frequencies: Frequencies):
        store, path = open_store(folder)
        store.create_dir(path, recursive=True)
        self.out, self.frequencies = store.open_output_stream(f"{path}/{name}"), frequencies
        self.out.write(MAGIC)
        self.held: list[np.ndarray] = []
        self.size = 0
        self.index: dict[str, list] = {"frames": [], "doc_ids": [], "n_tokens": []}

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.index["doc_ids"].append(doc_id)
        self.index["n_tokens"].append(len(ids))
        self.held.append(ids)
        self.size += len(ids)
        if self.size >= LANES * LENGTH:
            ids = np.concatenate(self.held)
            whole = len(ids) // (LANES * LENGTH) * LANES * LENGTH
            for at in range(0, whole, LANES * LENGTH):
                self._frame(ids[at : at + LANES * LENGTH])
            self.held, self.size = [ids[whole:]], len(ids) - whole

    def _frame(self, ids: np.ndarray) -> None:
        frame = self.frequencies.encode(ids)
        self.index["frames"].append([self.out.tell(), len(ids), zlib.crc32(frame)])
        self.out.write(frame)

    def close(self) -> None:
        if self.size:
            self._frame(np.concatenate(self.held))
        index = json.dumps(self.index, separators=(",", ":")).encode()
        tail = len(index).to_bytes(8, "little") + zlib.crc32(index).to_bytes(4, "little") + MAGIC
        self.out.write(index + tail)
        self.out.close()


def read_index(path: str) -> dict[str, list]:
    """The checkpoints and documents of a file."""
    store, path = open_store(path)
    with store.open_input_file(path) as f:
        size = f.size()
        tail = f.read_at(20, size - 20)
        length = int.from_bytes(tail[:8], "little")
        index = f.read_at(length, size - 20 - length)
    if tail[12:] != MAGIC or zlib.crc32(index) != int.from_bytes(tail[8:12], "little"):
        raise ValueError(f"{path} is damaged or no token file")
    return json.loads(index)


def read_frames(path: str, frames: list, frequencies: Frequencies) -> Iterator[np.ndarray]:
    """The token ids of some of a file's frames, each checked and decoded on its own."""
    store, inner = open_store(path)
    ends = [f[0] for f in read_index(path)["frames"][1:]]
    with store.open_input_file(inner) as f:
        for at, n, checksum in frames:
            end = next((e for e in ends if e > at), None)
            frame = f.read_at((end or f.size()) - at, at)
            if end is None:
                frame = frame[: len(frame) - 20 - int.from_bytes(frame[-20:-12], "little")]
            if zlib.crc32(frame) != checksum:
                raise ValueError(f"{path}: the frame at byte {at} is damaged")
            yield frequencies.decode(frame, n)


def read_documents(path: str, frequencies: Frequencies) -> Iterator[tuple[int | None, np.ndarray]]:
    """``doc_id`` and token ids of every document of a file, one frame in memory at a time."""
    index = read_index(path)
    frames, held = read_frames(path, index["frames"], frequencies), np.zeros(0, np.uint32)
    for doc_id, n in zip(index["doc_ids"], index["n_tokens"]):
        while len(held) < n:
            held = np.concatenate([held, next(frames)])
        yield doc_id, held[:n]
        held = held[n:]


@lru_cache(maxsize=1)
def library_encoder(vocabulary: str) -> Callable[[pa.Array], pa.ListArray]:
    """Encodes texts with the tokenizers library; equal to its ``encode`` of each text."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks fill the cores
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    spaced = np.array([(tokenizer.id_to_token(i) or "").startswith("Ġ") for i in range(tokenizer.get_vocab_size())])
    marks = [t.content for t in tokenizer.get_added_tokens_decoder().values()]

    def encode(pieces: list[str], others: list[str]) -> pa.ListArray:
        # One call for many pieces: each begins where a token begins with a space.
        runs = ["".join(f" {p}" for p in pieces[i : i + 20_000]) for i in range(0, len(pieces), 20_000)]
        found = [np.array(e.ids, np.int32) for e in tokenizer.encode_batch_fast(runs, add_special_tokens=False)]
        ids = np.concatenate([np.zeros(0, np.int32), *found])
        rest = [e.ids for e in tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        ends = np.r_[np.flatnonzero(spaced[ids]), len(ids) + np.cumsum([0, *map(len, rest)])]
        return lists(ends, np.concatenate([ids, *(np.array(r, np.int32) for r in rest)]))

    memory = Remembered()
    return lambda texts: encode_texts(texts, encode, marks, memory)


def write(docs: DataFrame, vocabulary: str, folder: str, end_id: int = 0, files: int | None = None) -> DataFrame:
    """Write the token ids of ``docs`` under ``folder`` and return the list of its files.

    Each document's ids are followed by ``end_id``; null and empty texts have only that. Rows
    without an id come first, rows that repeat one follow each other. The list has ``file``,
    ``number`` (files in ascending order of ids) and ``n_tokens``, and is stored as the table
    ``files`` of the folder. A task that is run again writes a new file, and only finished
    ones are listed.
    """
    spark = docs.sparkSession
    scratch = Scratch(spark, "token-files")
    shared = spark.sparkContext.broadcast(vocabulary)
    kind = "<u2" if len(json.loads(vocabulary)["model"]["vocab"]) < 65_000 else "<u4"

    @F.arrow_udf("binary")
    def packed(texts: pa.Array) -> pa.Array:
        encode, out = library_encoder(shared.value), []
        for block in blocks(texts):
            found = encode(block)
            ends, ids = found.offsets.to_numpy(), found.values.to_numpy().astype(kind)
            out += [ids[a:b].tobytes() + np.array([end_id], kind).tobytes() for a, b in zip(ends, ends[1:])]
        return pa.array(out, pa.binary())

    ids = scratch.store(docs.select("doc_id", packed("text").alias("ids")), "ids", compression="zstd")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1, np.int64)
        for batch in batches:
            own = b"".join(row.as_buffer() for row in batch.column("ids"))
            own = np.bincount(np.frombuffer(own, kind), minlength=len(total))
            own[: len(total)] += total
            total = own
        some = np.flatnonzero(total)
        yield pa.record_batch([pa.array(some), pa.array(total[some])], ["id", "n"])

    rows = ids.select("ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(max((r.id for r in rows), default=0) + 1, np.int64)  # one for each id of the vocabulary
    counts[[r.id for r in rows]] = [r.n for r in rows]
    table = Frequencies.of(counts).scaled.astype("<u4")
    store, path = open_store(folder)
    store.create_dir(path, recursive=True)
    with store.open_output_stream(f"{path}/frequencies.u32") as f:
        f.write(table.tobytes())
    shared_table = spark.sparkContext.broadcast(table)

    def save(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId()
        name, writer, total = f"{number:05}-{uuid.uuid4().hex}.tokens", None, 0
        for batch in batches:
            for doc_id, row in zip(batch.column("doc_id").to_pylist(), batch.column("ids")):
                writer = writer or Writer(folder, name, Frequencies(shared_table.value))
                own = np.frombuffer(row.as_buffer(), kind)
                writer.add(doc_id, own)
                total += len(own)
        if writer:
            writer.close()
            yield pa.record_batch([pa.array([f"{folder}/{name}"]), pa.array([number]), pa.array([total])], ["file", "number", "n_tokens"])

    ordered = ids.repartitionByRange(files or shuffle_partitions(spark), "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(save, "file string, number bigint, n_tokens bigint").write.parquet(f"{folder}/files")
    scratch.drop()
    return spark.read.schema("file string, number bigint, n_tokens bigint").parquet(f"{folder}/files")


def read(spark: SparkSession, folder: str, schema: str, describe: Callable[[int | None, int, np.ndarray], tuple]) -> DataFrame:
    """One row for each document in the files under ``folder``, in parallel by file.

    ``describe`` makes a row of columns ``schema`` from the document's id, the number of ids
    in all documents before it, and its own.
    """
    store, path = open_store(folder)
    with store.open_input_file(f"{path}/frequencies.u32") as f:
        table = spark.sparkContext.broadcast(np.frombuffer(f.read(), "<u4"))
    files = spark.read.parquet(f"{folder}/files").orderBy("number").collect()  # one row a file
    starts = np.cumsum([0, *(f.n_tokens for f in files)]).tolist()
    listed = spark.createDataFrame([(f.file, s) for f, s in zip(files, starts)], "file string, start bigint")

    kinds = to_arrow_schema(StructType.fromDDL(schema))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = Frequencies(table.value)
        for batch in batches:
            for file in batch.to_pylist():
                start, out = file["start"], []
                for doc_id, ids in read_documents(file["file"], frequencies):
                    out.append(describe(doc_id, start, ids))
                    start += len(ids)
                yield pa.record_batch([pa.array(c, k.type) for c, k in zip(zip(*out), kinds)], schema=kinds)

    return listed.repartition(max(len(files), 1), "file").mapInArrow(rows, schema)
