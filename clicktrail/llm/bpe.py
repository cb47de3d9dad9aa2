"""Byte-level BPE: text to token ids and back, in bounded working memory.

The encoder is a streaming transducer. How a merge list splits a stretch of bytes can only
depend on what follows it through a chain of merges with rising ranks. The longest such chain
gives the *lookahead*: tokens that end further than that before the end of what has been read
can never change, so they are emitted at once and only the bytes behind them stay in memory.
Words shorter than one window, which is nearly all of them, are merged many at a time.

The decoder is a state machine from bytes to text: it takes token ids block by block and keeps
at most the few bytes of a character that is not complete yet.
"""

from __future__ import annotations

import codecs
import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Byte-level pre-tokenizers of this family cut text here before any merge.
WORD = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
#: Pieces between spaces whose words depend on the space before or after them.
AT_WHITE_SPACE = r"^$|^[\x09-\x0d\x1c-\x20\x{85}\p{Z}]|[\x09-\x0d\x1c-\x20\x{85}\p{Z}]$"
#: Bytes of a word read between two emissions, characters of text and ids handled at once.
BLOCK_BYTES, BLOCK_CHARS, BLOCK_IDS = 4096, 4_000_000, 65_536
#: Pieces of text whose ids a worker keeps.
REMEMBERED = 600_000
NEVER = np.iinfo(np.int64).max


def printable_bytes() -> dict[str, int]:
    """How vocabulary files of this kind spell bytes: printable Latin-1 characters stand for
    themselves, the other bytes follow in order from U+0100."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


def sufficient_lookahead(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after which no later input can change a token.

    More input changes the split to its left only if it takes part in a merge that would
    otherwise not happen, which frees the token before it for another merge of higher rank,
    and so on to the left. ``reach[t]`` is the longest stretch, in bytes, of a chain that so
    far ends with ``t`` at its left edge. One pass in rank order finds the maximum.
    """
    reach: dict[bytes, int] = {}
    longest = max((len(a) + len(b) for a, b in merges), default=1)
    for left, right in merges:
        behind = max((reach.get(right[:n], 0) for n in range(1, len(right) + 1)), default=0)
        reach[left] = max(reach.get(left, 0), len(left) + max(behind, len(right)))
    return max(reach.values(), default=1) + longest


class Remembered:
    """Pieces of text that a worker has encoded, and their ids."""

    def __init__(self):
        self.pieces, self.ids = pa.array([], pa.string()), lists(np.zeros(1), [])

    def add(self, pieces: pa.Array, ids: pa.ListArray) -> None:
        """Keep more pieces; the oldest go first."""
        keep = max(0, REMEMBERED - len(pieces))
        old = slice(max(0, len(self.pieces) - keep), None)
        self.pieces = pa.concat_arrays([self.pieces[old], pieces])
        self.ids = pa.concat_arrays([self.ids[old], ids])


def encode_texts(
    texts: pa.Array,
    encode: Callable[[list[str], list[str]], pa.ListArray],
    marks: Iterable[str],
    memory: Remembered,
) -> pa.ListArray:
    """Token ids of each text; none for null.

    Texts repeat most of what stands between two spaces, so each distinct piece of a block is
    encoded once, unless ``memory`` has it, and looked up from there. A single space between two other characters always
    starts a word, which makes these pieces independent. Texts where a space meets other white
    space, or that hold one of ``marks``, the strings of added tokens, are encoded as a whole.

    ``encode`` takes pieces, each to be read with a space before it, and other texts, and gives
    the ids of all of them in this order.
    """
    texts = texts.cast(pa.string()).fill_null("")
    split = pc.split_pattern(texts, " ")
    starts = split.offsets.to_numpy()
    coded = split.values.dictionary_encode()
    codes, pieces = coded.indices.to_numpy(), coded.dictionary
    bound = pc.match_substring_regex(pieces, AT_WHITE_SPACE)
    for mark in marks:
        bound = pc.or_(bound, pc.match_substring(pieces, mark))
    bound = bound.to_numpy(zero_copy_only=False)
    has_bound = np.r_[0, np.cumsum(bound[codes])]
    whole = has_bound[starts[1:]] > has_bound[starts[:-1]]

    free = np.flatnonzero(~bound)
    wanted = pieces.take(pa.array(free))
    at = pc.index_in(wanted, value_set=memory.pieces).fill_null(-1).to_numpy()
    old, new = len(memory.pieces), wanted.filter(pa.array(at < 0))
    place = np.zeros(len(pieces), np.int64)
    place[free] = np.where(at < 0, old + np.cumsum(at < 0) - 1, at)
    sequence, used = place[codes], np.ones(len(codes), bool)
    sequence[starts[:-1]] = old + len(new) + np.arange(len(texts))
    for n in np.flatnonzero(whole):
        used[starts[n] + 1 : starts[n + 1]] = False
    others = [t if w else t.partition(" ")[0] for t, w in zip(texts.to_pylist(), whole)]
    found = encode(new.to_pylist(), others)
    ids = pa.concat_arrays([memory.ids, found]).take(pa.array(sequence[used]))
    memory.add(new, found[: len(new)])
    ends = np.r_[0, np.cumsum(used)][starts]
    return lists(ids.offsets.to_numpy()[ends], ids.values)


def lists(ends: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Arrow lists of ``values`` that end at ``ends`` (which begins with the first one's start)."""
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, pa.int32()))


def blocks(texts: pa.Array) -> Iterator[pa.Array]:
    """Runs of rows of about ``BLOCK_CHARS`` bytes, so that memory doesn't grow with a batch."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False)
    cut = np.flatnonzero(np.diff(np.cumsum(sizes) // BLOCK_CHARS)) + 1
    for a, b in zip([0, *cut], [*cut, len(texts)]):
        yield texts.slice(a, b - a)


class Transducer:
    """Encodes and decodes with one merge list. Equal to merging over the whole text."""

    def __init__(self, merges: list[tuple[bytes, bytes]], ids: dict[bytes, int], added: dict[str, int]):
        self.added = added
        self.marks = re.compile("|".join(map(re.escape, sorted(added, key=len, reverse=True))) or r"(?!)")
        spelled = {i: token for token, i in ids.items()} | {i: s.encode() for s, i in added.items()}
        self.size = max(spelled, default=0) + 1
        self.table = pa.array([spelled.get(i, b"") for i in range(self.size)], pa.binary())
        self.lengths = pc.binary_length(self.table).to_numpy()
        self.single = np.array([ids.get(bytes([b]), -1) for b in range(256)])
        keys = np.array([ids[a] * self.size + ids[b] for a, b in merges], np.int64)
        self.rank = np.argsort(keys)
        self.keys = keys[self.rank]
        self.joined = np.array([ids[a + b] for a, b in merges], np.int64)
        self.lookahead = sufficient_lookahead(merges)
        self.memory = Remembered()
        pairs = np.arange(65_536)
        self.of_bytes = self.ranks(self.single[pairs >> 8], self.single[pairs & 255])

    @classmethod
    def from_json(cls, text: str) -> Transducer:
        """From the JSON of a byte-level BPE tokenizer file."""
        spec = json.loads(text)
        model, kind = spec["model"], (spec.get("pre_tokenizer") or {}).get("type")
        if model.get("type", "BPE") != "BPE" or kind != "ByteLevel":
            raise ValueError("the vocabulary file does not describe a byte-level BPE")
        spelled = printable_bytes()
        to_bytes = lambda token: bytes(map(spelled.__getitem__, token))
        added = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        merges = [(to_bytes(a), to_bytes(b)) for a, b in pairs]
        ids = {to_bytes(t): i for t, i in model["vocab"].items() if t not in added}
        return cls(merges, ids, added)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of the merge of each pair of ids; ``NEVER`` if there is none."""
        if not len(self.keys):
            return np.full(len(left), NEVER)
        key = left * self.size + right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where((self.keys[at] == key) & (left >= 0) & (right >= 0), self.rank[at], NEVER)

    def merge(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of many short words at once, and how many each word has.

        ``data`` holds the words' bytes one after another, ``ends`` where each ends; none is
        empty. Every step joins each word's pair of lowest rank, wherever it stands in it.
        """
        n = len(ends)
        ids, word = self.single[data], np.repeat(np.arange(n), np.diff(ends, prepend=0))
        last = np.zeros(len(data), bool)
        last[ends - 1] = True
        rank = np.full(len(data), NEVER)
        rank[:-1] = self.of_bytes[data[:-1].astype(np.int64) << 8 | data[1:]]
        rank[last] = NEVER
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(ids):
            begins = np.flatnonzero(np.r_[True, last[:-1]])
            lowest = np.minimum.reduceat(rank, begins)
            lowest = np.repeat(lowest, np.diff(np.r_[begins, len(ids)]))
            open_ = lowest != NEVER
            if not open_.all():
                done.append((word[~open_], ids[~open_]))
                ids, word, last, rank, lowest = (x[open_] for x in (ids, word, last, rank, lowest))
                if not len(ids):
                    break
            hit = rank == lowest
            if (hit[1:] & hit[:-1]).any():  # x x x: join the first two
                at = np.arange(len(hit))
                run = np.maximum.accumulate(np.where(hit & ~np.r_[False, hit[:-1]], at, 0))
                hit &= (at - run) % 2 == 0
            at = np.flatnonzero(hit)
            ids[at], last[at] = self.joined[rank[at]], last[at + 1]
            keep = np.ones(len(ids), bool)
            keep[at + 1] = False
            at -= np.arange(len(at))
            ids, word, last, rank = (x[keep] for x in (ids, word, last, rank))
            rank[at] = NEVER
            changed = np.concatenate([at, at[at > 0] - 1])
            changed = changed[~last[changed]]
            rank[changed] = self.ranks(ids[changed], ids[changed + 1])
        words, tokens = (np.concatenate(x) for x in zip(*done)) if done else (np.zeros(0, int),) * 2
        return tokens[np.argsort(words, kind="stable")], np.bincount(words, minlength=n)

    def stream(self, word: np.ndarray) -> np.ndarray:
        """Ids of one word, read block by block; each is emitted as soon as it is stable."""
        out, begin, end = [], 0, 0
        while end < len(word):
            end = min(end + BLOCK_BYTES + self.lookahead * (end == 0), len(word))
            ids, _ = self.merge(word[begin:end], np.array([end - begin]))
            if end < len(word):
                reach = np.cumsum(self.lengths[ids])
                stable = np.searchsorted(reach, end - begin - self.lookahead, "right")
                ids, begin = ids[:stable], begin + (reach[stable - 1] if stable else 0)
            out.append(ids)
        return np.concatenate(out) if out else np.zeros(0, int)

    def words(self, words: pa.Array) -> pa.ListArray:
        """Ids of distinct words; the string of an added token has its own id."""
        own = {i: self.added[w] for i, w in enumerate(words.to_pylist()) if w in self.added} if self.added else {}
        ends, data = np.frombuffer(words.buffers()[1], "<i4")[words.offset :][: len(words) + 1], words.buffers()[2]
        data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
        sizes = np.diff(ends)
        short = np.flatnonzero(sizes <= BLOCK_BYTES)
        kept = np.repeat(sizes <= BLOCK_BYTES, sizes)
        tokens, counts = self.merge(data[ends[0] : ends[-1]][kept], np.cumsum(sizes[short]))
        n = np.zeros(len(words), np.int64)
        n[short] = counts
        special = {i: self.stream(data[ends[i] : ends[i + 1]]) for i in np.flatnonzero(sizes > BLOCK_BYTES)}
        special |= {i: np.array([token]) for i, token in own.items()}
        if special:
            parts, at = [], np.r_[0, np.cumsum(n)]
            for i, next_ in zip([-1, *sorted(special)], [*sorted(special), len(words)]):
                parts += [special[i]] if i >= 0 else []
                parts.append(tokens[at[i + 1] : at[next_]])
            tokens = np.concatenate(parts)
            n[list(special)] = [len(x) for x in special.values()]
        return lists(np.r_[0, np.cumsum(n)], tokens)

    def cut(self, text: str) -> list[str]:
        """The words of a text, and the strings of added tokens in it."""
        out, done = [], 0
        for mark in self.marks.finditer(text):
            out += [*WORD.findall(text[done : mark.start()]), mark[0]]
            done = mark.end()
        return out + WORD.findall(text[done:])

    def pieces(self, pieces: list[str], others: list[str]) -> pa.ListArray:
        """Ids of pieces that follow a space, and of other texts. Each distinct word is merged once."""
        words = WORD.findall("".join(f" {p}" for p in pieces))
        opens = pc.starts_with(pa.array(words, pa.string()), " ").to_numpy(zero_copy_only=False)
        cuts = [self.cut(text) for text in others]
        ends = np.r_[np.flatnonzero(opens), len(words) + np.cumsum([0, *map(len, cuts)])]
        coded = pa.array([*words, *chain.from_iterable(cuts)], pa.string()).dictionary_encode()
        ids = self.words(coded.dictionary).take(coded.indices)
        return lists(ids.offsets.to_numpy()[ends], ids.values)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Token ids of each text."""
        found = [encode_texts(block, self.pieces, self.added, self.memory) for block in blocks(texts)]
        pa.default_memory_pool().release_unused()  # workers live on, also those that wait
        return pa.concat_arrays(found) if found else lists(np.zeros(1), [])

    def decode(self, ids: np.ndarray) -> str:
        """Text of token ids. Bytes that are no UTF-8 become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        out = []
        for at in range(0, len(ids), BLOCK_IDS):
            tokens = self.table.take(pa.array(ids[at : at + BLOCK_IDS]))
            end = np.frombuffer(tokens.buffers()[1], "<i4")[len(tokens)]
            out.append(state.decode(memoryview(tokens.buffers()[2])[:end] if end else b""))
        return "".join([*out, state.decode(b"", final=True)])


@lru_cache(maxsize=2)
def transducer(vocabulary: str) -> Transducer:
    """The transducer of a vocabulary file's JSON, built once per process."""
    return Transducer.from_json(vocabulary)


def read_vocabulary(spark: SparkSession, path: str) -> str:
    """The JSON text of a tokenizer file, from the caller's disk or any store Spark reads."""
    try:
        with open(path, encoding="utf-8") as f:
            return f.read()
    except FileNotFoundError:
        return spark.read.text(path, wholetext=True).first()[0]


def encode(text: Column, spark: SparkSession, vocabulary: str) -> Column:
    """Token ids (array of int) of a text column; none for a null or empty text.

    ``vocabulary`` is the JSON of a byte-level BPE tokenizer file, sent to the workers once.
    The strings of added tokens, such as an end-of-text mark, become their own ids.
    """
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("array<int>")
    def token_ids(texts: pa.Array) -> pa.Array:
        return transducer(shared.value).encode(texts)

    return token_ids(text)


def decode(ids: Column, spark: SparkSession, vocabulary: str) -> Column:
    """Text of an array of token ids; null for null. Ids outside the vocabulary are an error."""
    shared = spark.sparkContext.broadcast(vocabulary)

    @F.arrow_udf("string")
    def texts(rows: pa.Array) -> pa.Array:
        decoder = transducer(shared.value)
        values, ends = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_numpy()
        rows = zip(ends, ends[1:], rows.is_null().to_pylist())
        found = pa.array([None if empty else decoder.decode(values[a:b]) for a, b, empty in rows], pa.string())
        pa.default_memory_pool().release_unused()
        return found

    return texts(ids)


def encode_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """``docs`` with the columns ``ids`` and ``n_tokens`` of their ``text``; they replace
    columns of those names. One row per input row, whatever its other columns hold."""
    ids = encode(F.col("text"), docs.sparkSession, vocabulary)
    return docs.withColumn("ids", ids).withColumn("n_tokens", F.size("ids").cast("long"))
