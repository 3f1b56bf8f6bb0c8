"""Byte-level BPE: a streaming encoder with bounded lookahead, and its decoder.

Text is split into words first, and merges never cross words. A word's tokens
are final once enough of it has been read: how much follows from the merge
list alone, see :func:`lookahead`. So even a word without end is encoded in
constant memory. Decoding feeds token bytes to a UTF-8 state machine that
holds back an unfinished character until its last byte arrives.
"""

from __future__ import annotations

import codecs
import json
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kirana.llm.texts import column_bytes

#: How byte-level BPE vocabularies of this family split text into words.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters of text that are encoded at once.
CHUNK = 1 << 20
#: A space amid white space, where a text can't be cut.
AMID_SPACE = regex.compile(r"\s (?:\s|\Z)")
#: The place between a character and a space, neither of them amid white space.
CUT = regex.compile(r"\S(?= \S)")
#: Parts of texts that a task remembers before it starts anew.
CACHED_PARTS = 600_000
#: Texts in one output batch: at most so many, and no more once this many characters came together.
BATCH_ROWS, BATCH_CHARS = 1000, 4 << 20


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the other bytes for the
    characters from 256 on, in order.
    """
    plain = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [byte for byte in range(256) if byte not in set(plain)]
    return {chr(byte): byte for byte in plain} | {chr(256 + i): byte for i, byte in enumerate(others)}


def lookahead(merges: list[tuple[int, int]], merged: list[int], sizes: list[int]) -> int:
    """Bytes that must follow a token before no further text can change it.

    Text appended to a word can take the last symbol y away from a merge
    (x, y). Then x is free for a later merge (w, x), which frees w, and so on
    to the left, each time by a merge later in the list. The longest such
    chain, in bytes, is how far a change can reach. ``reach[x]`` is the
    longest one so far that ends by freeing x.
    """
    first_part = {new: pair[0] for new, pair in zip(merged, merges)}
    reach: dict[int, int] = {}
    for left, right in merges:
        longest, part = 0, right
        while part is not None:
            longest = max(longest, reach.get(part, 0))
            part = first_part.get(part)
        reach[left] = max(reach.get(left, 0), longest + sizes[left])
    return max(reach.values(), default=0) + max(sizes)


class Merges:
    """The merge list as a hash table over pairs of tokens, looked up for many pairs at once."""

    SLOTS = 1 << 20

    def __init__(self, pairs: list[tuple[int, int]], merged: list[int]) -> None:
        self.never = len(pairs)
        self.merged = np.array([*merged, -1], np.int64)
        self.keys = np.full(self.SLOTS, -1, np.int64)
        self.ranks = np.full(self.SLOTS, self.never, np.int32)
        left, right = np.array(pairs, np.int64).reshape(-1, 2).T
        for rank, (key, slot) in enumerate(zip((left << 32 | right).tolist(), self.slot(left, right).tolist())):
            while self.keys[slot] >= 0:
                slot = (slot + 1) % self.SLOTS
            self.keys[slot], self.ranks[slot] = key, rank

    def slot(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left * 0x9E3779B1 + right * 0x85EBCA6B >> 7) & (self.SLOTS - 1)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, or ``never``."""
        keys, slots = left << 32 | right, self.slot(left, right)
        found = self.keys[slots]
        ranks = np.where(found == keys, self.ranks[slots], self.never)
        rest = np.flatnonzero((found != keys) & (found >= 0))
        while len(rest):
            slots[rest] = (slots[rest] + 1) % self.SLOTS
            found = self.keys[slots[rest]]
            hit = found == keys[rest]
            ranks[rest[hit]] = self.ranks[slots[rest[hit]]]
            rest = rest[~hit & (found >= 0)]
        return ranks

    def apply(self, tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge the tokens of words, whose sizes are given; return tokens and sizes.

        Each round makes the earliest merge of every word, everywhere in it.
        """
        word = np.repeat(np.arange(len(sizes)), sizes)
        done_tokens, done_words = [], []
        while len(tokens):
            same = word[1:] == word[:-1]
            ranks = np.full(len(tokens), self.never)
            ranks[:-1][same] = self.rank(tokens[:-1][same], tokens[1:][same])
            starts = np.flatnonzero(np.concatenate(([True], ~same)))
            best = np.repeat(np.minimum.reduceat(ranks, starts), np.diff(starts, append=len(tokens)))
            open_ = best < self.never
            if not open_.all():
                done_tokens.append(tokens[~open_])
                done_words.append(word[~open_])
                tokens, word, ranks, best = tokens[open_], word[open_], ranks[open_], best[open_]
            joins = ranks == best
            places = np.arange(len(tokens))
            # of joins that overlap, as in a run of one letter, every second one from the left
            run = places - np.maximum.accumulate(np.where(joins, -1, places))
            joins &= run % 2 == 1
            tokens = np.where(joins, self.merged[ranks], tokens)
            keep = np.ones(len(tokens), bool)
            keep[1:] = ~joins[:-1]
            tokens, word = tokens[keep], word[keep]
        if not done_words:
            return tokens, sizes
        words = np.concatenate(done_words)
        return np.concatenate(done_tokens)[np.argsort(words, kind="stable")], np.bincount(words, minlength=len(sizes))


class ByteBPE:
    """Encoder and decoder of one tokenizer file (JSON, byte-level BPE)."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab, letters = spec["model"]["vocab"], byte_letters()
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self.tokens = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, number in vocab.items():
            self.tokens[number] = bytes(letters[letter] for letter in token)
        for token, number in self.special.items():
            self.tokens[number] = token.encode()
        self.bytes = np.zeros(256, np.int64)
        for letter, byte in letters.items():
            self.bytes[byte] = vocab[letter]
        pairs = [pair.split(" ") if isinstance(pair, str) else pair for pair in spec["model"]["merges"]]
        merges = [(vocab[left], vocab[right]) for left, right in pairs]
        merged = [vocab[left + right] for left, right in pairs]
        self.merges = Merges(merges, merged)
        self.lookahead = lookahead(merges, merged, list(map(len, self.tokens)))
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.cache: dict[str, bytes] = {}

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Tokens of words read as wholes, one after the other, and how many each has."""
        data = np.frombuffer(b"".join(words), np.uint8)
        return self.merges.apply(self.bytes[data], np.fromiter(map(len, words), np.int64, len(words)))

    def stream(self, data: bytes) -> Iterator[np.ndarray]:
        """Tokens of one long word, each emitted once no later byte can change it."""
        start, window = 0, 4 * self.lookahead
        while len(data) - start > window:
            tokens, _ = self.merge([data[start:start + window]])
            ends = np.cumsum([len(self.tokens[token]) for token in tokens])
            stable = int(np.searchsorted(ends, window - self.lookahead, "right"))
            yield tokens[:stable]
            start += int(ends[stable - 1])
        yield self.merge([data[start:]])[0]

    def learn(self, parts: set[str]) -> None:
        """Remember the tokens of parts of a text, as 32-bit numbers in bytes.

        Parts without inner white space are cut into words all at once, with a
        line feed after each: it is a word of its own there.
        """
        plain = [part for part in parts if part.isprintable() and part[1:].strip() and len(part) <= self.lookahead]
        self.learn_plain(plain)
        rest = list(parts.difference(plain))
        words = [[word.encode() for word in WORDS.findall(part)] for part in rest]
        short = [max(map(len, own), default=0) <= 4 * self.lookahead for own in words]
        tokens, sizes = self.merge([word for own, whole in zip(words, short) if whole for word in own])
        ends = np.concatenate(([0], np.cumsum(sizes)))
        start = 0
        for part, own, whole in zip(rest, words, short):
            if whole:
                ids = tokens[ends[start]:ends[start + len(own)]]
                start += len(own)
            else:
                ids = np.concatenate([tokens for word in own for tokens in self.stream(word)])
            self.cache[part] = ids.astype("<i4").tobytes()

    def learn_plain(self, parts: list[str]) -> None:
        joined = "\n".join([*parts, ""])
        data = np.frombuffer(joined.encode(), np.uint8)
        words = WORDS.findall(joined)
        # the byte at which each character, and so each word, starts
        at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
        starts = at[np.cumsum(np.fromiter(map(len, words), np.int64, len(words)))]
        starts = np.concatenate(([0], starts))
        tokens, sizes = self.merges.apply(self.bytes[data], np.diff(starts))
        feeds = np.flatnonzero(data[starts[:-1]] == ord("\n"))
        ends = np.cumsum(sizes)[feeds] * 4
        encoded = tokens.astype("<i4").tobytes()
        start = 0
        for part, end in zip(parts, ends.tolist()):
            self.cache[part] = encoded[start:end - 4]
            start = end

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of texts. Special tokens in a text count as such.

        New words of all texts are merged together, about ``CHUNK`` characters
        of text at a time.
        """
        ids: list[list[bytes]] = [[] for _ in texts]
        waiting, size = [], 0
        for i, text in enumerate(texts):
            marked = self.marks and self.marks.search(text)
            for piece in self.marks.split(text) if marked else [text]:
                if marked and piece in self.special:
                    waiting.append((i, [piece]))
                    self.cache[piece] = np.array(self.special[piece], "<i4").tobytes()
                    continue
                for chunk in chunks(piece):
                    waiting.append((i, cut(chunk)))
                    size += len(chunk)
                    if size >= CHUNK:
                        self.flush(waiting, ids)
                        waiting, size = [], 0
        self.flush(waiting, ids)
        return [np.frombuffer(b"".join(own), "<i4") for own in ids]

    def flush(self, waiting: list[tuple[int, list[str]]], ids: list[list[bytes]]) -> None:
        """Look up the parts that wait, after merging those not remembered."""
        new = set().union(*(parts for _, parts in waiting)).difference(self.cache)
        self.learn(new)
        for i, parts in waiting:
            ids[i].append(b"".join(map(self.cache.__getitem__, parts)))
        if len(self.cache) >= CACHED_PARTS:
            self.cache.clear()

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        """The text of token ids, a chunk at a time; bytes that are no UTF-8 become the replacement character."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for start in range(0, len(ids), CHUNK):
            yield state.decode(b"".join(map(self.tokens.__getitem__, ids[start:start + CHUNK].tolist())))
        yield state.decode(b"", final=True)


def cut(chunk: str) -> list[str]:
    """Parts of a text that are tokenized each on its own.

    A word takes one space before it along, so a text can be cut before any
    space but one amid white space. A text that has such a space is cut into
    words.
    """
    if AMID_SPACE.search(chunk):
        return WORDS.findall(chunk)
    first, *rest = chunk.split(" ")
    return [first, *map(" ".__add__, rest)]


def chunks(text: str) -> Iterator[str]:
    """The text in chunks of about ``CHUNK`` characters, cut before a space between other characters."""
    start = 0
    while len(text) - start > CHUNK:
        cut = CUT.search(text, start + CHUNK)
        if not cut:
            break
        yield text[start:cut.start() + 1]
        start = cut.start() + 1
    yield text[start:]


@lru_cache(maxsize=2)
def load(path: str) -> ByteBPE:
    """The tokenizer of a file, loaded once in each Python process."""
    return ByteBPE(path)


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every document of ``docs`` (doc_id, text), and the text decoded from them.

    ``tokenizer`` is the path of a tokenizer file that every machine can read.
    Returns doc_id, ids and decoded. A null or empty text has no ids and an
    empty decoded text. Repeated rows come back as often as they are there;
    other columns are ignored.
    """
    source = docs.select("doc_id", "text")
    schema = StructType([source.schema["doc_id"], *StructType.fromDDL("ids array<int>, decoded string")])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = load(tokenizer)
        for batch in batches:
            texts, start, size = [], 0, 0
            for i, text in enumerate(column_bytes(batch.column(1)), 1):
                texts.append(text.decode())
                if i == len(batch) or (size := size + len(text)) >= BATCH_CHARS or i - start >= BATCH_ROWS:
                    ids = bpe.encode(texts)
                    decoded = ["".join(bpe.decode(own)) for own in ids]
                    ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                    lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                    yield pa.RecordBatch.from_arrays([batch.column(0)[start:i], lists.cast(arrow.field(1).type),
                                                      pa.array(decoded, pa.string())], schema=arrow)
                    texts, start, size = [], i, 0

    return source.mapInArrow(run, schema)
