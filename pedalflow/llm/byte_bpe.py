"""Byte-level BPE encoding and decoding with a rank queue over whole blocks of text.

The distinct pre-tokens of a block are laid out side by side as linked lists of tokens. Every
mergeable pair waits in the bucket of its merge rank. A hierarchy of 64-bit maps marks the buckets
in use, so the next rank is found by a few find-first-set steps, and all pairs of that rank merge at
once. Entries whose pair has changed meanwhile are stale and skipped. A pre-token of a million
characters is therefore no harder than as many short ones.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pedalflow.llm.arrow_columns import append_columns

RANK_FILE = "byte_bpe_50k.tiktoken"
# The split pattern that belongs to the rank files: contractions, words, numbers, punctuation, space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
BLOCK_CHARS = 4_000_000
CACHED_PIECES = 250_000

NO_RANK = np.iinfo(np.int32).max



class RankQueue:
    """Positions by merge rank, with maps of 64 bits a word over the ranks and over the words below."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.maps: list[list[int]] = []
        while not self.maps or len(self.maps[-1]) > 1:
            ranks = (ranks + 63) >> 6
            self.maps.append([0] * ranks)

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        cuts = np.flatnonzero(ranks[1:] != ranks[:-1]) + 1
        starts = [0, *cuts.tolist(), len(ranks)]
        for rank, start, stop in zip(ranks[starts[:-1]].tolist() if len(ranks) else (), starts, starts[1:]):
            waiting = self.buckets.get(rank)
            if waiting is not None:
                waiting.append(positions[start:stop])
                continue
            self.buckets[rank] = [positions[start:stop]]
            for words in self.maps:
                before = words[rank >> 6]
                words[rank >> 6] = before | 1 << (rank & 63)
                if before:
                    break
                rank >>= 6

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank in use and its positions."""
        rank = 0
        for words in reversed(self.maps):
            bits = words[rank]
            rank = rank << 6 | (bits & -bits).bit_length() - 1
        at = rank
        for words in self.maps:
            words[at >> 6] &= ~(1 << (at & 63))
            if words[at >> 6]:
                break
            at >>= 6
        waiting = self.buckets.pop(rank)
        return rank, waiting[0] if len(waiting) == 1 else np.concatenate(waiting)


class BytePairEncoder:
    """``ranks`` maps the bytes of each token to its id, which is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.split = ranks, regex.compile(pattern)
        self.size = max(ranks.values()) + 1
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * (self.size + 1) + right] = rank
        self.pair_keys = np.array(sorted(pairs), dtype=np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()] + [NO_RANK], dtype=np.int32)
        self.pair_keys = np.append(self.pair_keys, np.iinfo(np.int64).max)
        # The lowest rank of any pair that a token is part of.
        self.lowest_use = np.full(self.size, NO_RANK, dtype=np.int64)
        for side in np.divmod(self.pair_keys[:-1], self.size + 1):
            np.minimum.at(self.lowest_use, side, self.pair_ranks[:-1])
        # Bytes and the fence start as pairs of known rank.
        self.start_ids = np.array([ranks[bytes([b])] for b in range(256)] + [self.size], dtype=np.int64)
        self.start_ranks = self._rank(np.repeat(self.start_ids, 257), np.tile(self.start_ids, 257))
        self.ids_of: dict[str, bytes] = {}

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * (self.size + 1) + right
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_RANK)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Token ids of each piece as 32-bit integers, merging the lowest rank first and the leftmost pair within it.

        The pieces stand between fences, places whose token pairs with nothing, so no merge needs
        to ask where a piece ends.
        """
        lengths = np.array([len(p) for p in pieces])
        starts = np.cumsum(lengths + 1) - lengths
        n = int(lengths.sum()) + len(pieces) + 1
        fence = np.ones(n, dtype=bool)
        data = np.frombuffer(b"\0" + b"\0".join(pieces) + b"\0", dtype=np.uint8)
        fence[np.repeat(starts, lengths) + np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = False
        symbols = np.where(fence, 256, data.astype(np.int64))
        tokens = self.start_ids[symbols]
        following, preceding = np.arange(1, n + 1), np.arange(-1, n - 1)
        pair = np.full(n, NO_RANK, dtype=np.int32)
        pair[:-1] = self.start_ranks[symbols[:-1] * 257 + symbols[1:]]
        queue = RankQueue(self.size)
        at = np.flatnonzero(pair != NO_RANK)
        queue.push(pair[at], at)
        while queue.buckets:
            rank, at = queue.pop()
            at = np.sort(at[pair[at] == rank])  # others are stale
            if len(at) > 1:
                at = self._apart(at, following)
            if len(at) > 1 and self.lowest_use[rank] < rank:
                at = self._first_if_overtaken(rank, at, tokens, following, preceding, starts, queue)
            gone = following[at]
            left, right = preceding[at], following[gone]
            tokens[at], tokens[gone], pair[gone] = rank, -1, NO_RANK
            following[at], preceding[right] = right, at
            changed = np.concatenate((left, at))
            if len(at) > 1 and (right[:-1] == at[1:]).any():  # merges side by side changed one pair twice
                changed = np.unique(changed)
            fresh = self._rank(tokens[changed], tokens[following[changed]])
            pair[changed] = fresh
            known = fresh != NO_RANK
            queue.push(fresh[known], changed[known])
        kept = (tokens >= 0) & (tokens < self.size)
        ids, counts = tokens[kept].astype("<u4").tobytes(), 4 * np.cumsum(np.concatenate(([0], kept)))
        bounds = counts[starts], counts[starts + lengths]
        return [ids[a:b] for a, b in zip(*(x.tolist() for x in bounds))]

    def _first_if_overtaken(self, rank, at, tokens, following, preceding, starts, queue) -> np.ndarray:
        """Where merging would make a pair of lower rank, that pair is next, before the rest of its piece.

        Then only the first merge of each piece is done now and the others wait in the queue.
        """
        left, right = preceding[at], following[following[at]]
        merged = np.full(len(at), rank)
        made = np.minimum(self._rank(tokens[left], merged), self._rank(merged, tokens[right]))
        if made.min() > rank:
            return at
        first = np.unique(np.searchsorted(starts, at, side="right"), return_index=True)[1]
        later = np.setdiff1d(at, at[first])
        queue.push(np.full(len(later), rank), later)
        return at[first]

    @staticmethod
    def _apart(at: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Of pairs that overlap in a chain, as in ``aaaa``, every other one from the left."""
        linked = np.concatenate(([False], following[at[:-1]] == at[1:]))
        if not linked.any():
            return at
        order = np.arange(len(at))
        chain = np.maximum.accumulate(np.where(linked, 0, order))
        return at[(order - chain) % 2 == 0]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.split.findall(t) for t in texts]
        new = {p for pieces in split for p in pieces if p not in self.ids_of}
        if len(self.ids_of) + len(new) > CACHED_PIECES:
            self.ids_of = {}
            new = {p for pieces in split for p in pieces}
        merging = []
        for piece in new:
            rank = self.ranks.get(piece.encode())
            if rank is None:
                merging.append(piece)
            else:
                self.ids_of[piece] = rank.to_bytes(4, "little")
        if merging:
            self.ids_of.update(zip(merging, self.merge([p.encode() for p in merging])))
        return [b"".join(map(self.ids_of.__getitem__, pieces)) for pieces in split]


def read_ranks(data: bytes) -> dict[bytes, int]:
    """The lines of a rank file: a token in base 64 and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


@lru_cache(maxsize=1)
def _encoder(rank_file: bytes) -> BytePairEncoder:
    """One encoder a Python worker, whose cache then serves all tasks that run in it."""
    return BytePairEncoder(read_ranks(rank_file))


@lru_cache(maxsize=1)
def _tokens(rank_file: bytes) -> dict[int, bytes]:
    return {rank: token for token, rank in read_ranks(rank_file).items()}


def decode(ids: bytes, tokens: dict[int, bytes]) -> bytes:
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def share_ranks(spark: SparkSession, tokenizer_dir: str | None = None) -> Broadcast:
    """The rank file, under 1 MB, for all executors. The folder defaults to the variable TOKENIZER_DIR."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, RANK_FILE), "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def _encode_batch(texts: pa.Array, encoder: BytePairEncoder) -> list[pa.Array]:
    ids: list[bytes] = []
    block: list[str] = []
    held = 0
    for text in texts:
        block.append(text.as_py() or "")
        held += len(block[-1])
        if held >= BLOCK_CHARS:
            ids += encoder.encode(block)
            block, held = [], 0
    ids += encoder.encode(block)
    return [pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())]


def encode_texts(documents: DataFrame, ranks: Broadcast, text: str = "text") -> DataFrame:
    """Add n_tokens and ids, the token ids as little-endian unsigned 32-bit integers.

    A null text is encoded like an empty one, without tokens. Special tokens are not recognized: their
    strings are ordinary text. Columns of these names are replaced.
    """
    return append_columns(
        documents, text, "n_tokens bigint, ids binary", lambda texts: _encode_batch(texts, _encoder(ranks.value))
    )


def decode_ids(encoded: DataFrame, ranks: Broadcast, ids: str = "ids") -> DataFrame:
    """Add decoded, the bytes that the ids stand for."""
    return append_columns(
        encoded, ids, "decoded binary",
        lambda column: [pa.array([decode(x.as_py() or b"", _tokens(ranks.value)) for x in column], pa.binary())],
    )


def encode_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the token ids of every document and of what they decode to."""
    ranks = share_ranks(spark, tokenizer_dir)
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    encoded = encode_texts(documents, ranks).select("doc_id", "n_tokens", "ids")
    return decode_ids(encoded, ranks).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
