"""Byte-level BPE encoding and decoding of whole document tables.

Texts are split by the tokenizer's pattern and every match is encoded by itself: its bytes are
merged pair by pair, the pair of lowest rank first.  Each task merges a distinct match once,
all new matches of some megabytes of text together, by a rank map that travels with the job.
Decoding joins the tokens' bytes.  Both are a single pass without a shuffle.
"""

from __future__ import annotations

import base64
import heapq
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from threadlens.llm.graph import with_texts
from threadlens.llm.hashing import texts_in_slices

# Unicode's white space; Python's own \s has four control characters more.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
PATTERN = (rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{SPACE}\p{{L}}\p{{N}}]+"
           rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
# No match goes on where white space follows another character.
CHUNK = re.compile(rf"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
TOGETHER = 64
"""Matches of more bytes are merged one by one with a heap, in time near their length."""
REMEMBERED = 1 << 18
"""Chunks whose ids a task remembers before it starts afresh."""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file that the driver can open."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Merges:
    """The rank map, by token bytes and by pairs of neighbouring tokens."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.bytes = np.array([ranks[bytes([byte])] for byte in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(pairs), np.int64)
        self.merged = np.array([pairs[key] for key in self.keys.tolist()], np.int64)
        self.none = max(ranks.values()) + 1

    def together(self, matches: list[bytes]) -> list[bytes]:
        """The ids of each match as 32-bit integers: one merge in every match at a time."""
        sizes = np.fromiter(map(len, matches), np.int64, len(matches))
        tokens = self.bytes[np.frombuffer(b"".join(matches), np.uint8)]
        owner = np.repeat(np.arange(len(matches)), sizes)
        rank = self._ranks(tokens, owner, np.arange(len(tokens)))
        done_tokens, done_owner = [], []
        while len(tokens):
            begin = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
            length = np.diff(np.append(begin, len(tokens)))
            lowest = np.repeat(np.minimum.reduceat(rank, begin), length)
            over = lowest == self.none
            done_tokens.append(tokens[over])
            done_owner.append(owner[over])
            hits = np.flatnonzero((rank == lowest) & ~over)
            if not len(hits):
                break
            hits = hits[np.concatenate([[True], owner[hits[1:]] != owner[hits[:-1]]])]
            tokens[hits] = rank[hits]
            keep = ~over
            keep[hits + 1] = False
            at = np.cumsum(keep)[hits] - 1
            tokens, owner, rank = tokens[keep], owner[keep], rank[keep]
            for changed in (at, at[at > 0] - 1):
                rank[changed] = self._ranks(tokens, owner, changed)
        owner = np.concatenate(done_owner or [np.zeros(0, np.int64)])
        order = np.argsort(owner, kind="stable")
        tokens = np.concatenate(done_tokens or [owner])[order].astype("<i4").tobytes()
        bounds = (np.searchsorted(owner[order], np.arange(len(matches) + 1)) * 4).tolist()
        return [tokens[a:b] for a, b in zip(bounds, bounds[1:])]

    def _ranks(self, tokens: np.ndarray, owner: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rank of each token at ``at`` joined with its right neighbour in the same match."""
        after = np.minimum(at + 1, len(tokens) - 1)
        key = tokens[at] << 32 | tokens[after]
        found = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        known = (self.keys[found] == key) & (owner[at] == owner[after]) & (after > at)
        return np.where(known, self.merged[found], self.none)

    def alone(self, match: bytes) -> bytes:
        """The ids of one long match: a heap of pairs over a linked list of pieces."""
        ends = list(range(1, len(match) + 1)) + [0]
        before = list(range(-1, len(match)))
        heap = []

        def offer(start: int) -> None:
            middle = ends[start]
            if middle < len(match):
                rank = self.ranks.get(match[start:ends[middle]])
                if rank is not None:
                    heapq.heappush(heap, (rank, start, middle, ends[middle]))

        for start in range(len(match)):
            offer(start)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if ends[start] != middle or ends[middle] != end:
                continue
            ends[start], ends[middle] = end, 0
            before[end] = start
            offer(start)
            if start:
                offer(before[start])
        ids, start = [], 0
        while start < len(match):
            ids.append(self.ranks[match[start:ends[start]]])
            start = ends[start]
        return np.array(ids, "<i4").tobytes()

    def encode(self, matches: list[bytes]) -> dict[bytes, bytes]:
        known = {match: np.array([self.ranks[match]], "<i4").tobytes()
                 for match in matches if match in self.ranks}
        short = [match for match in matches if match not in known and len(match) <= TOGETHER]
        known.update(zip(short, self.together(short)))
        known.update((match, self.alone(match)) for match in matches if match not in known)
        return known


def _encoder(merges: Merges):
    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split = regex.compile(PATTERN).findall
        ids_of: dict[str, bytes] = {}
        for batch in batches:
            for begin, part in texts_in_slices(batch.column(1)):
                chunks = [CHUNK.findall(text or "") for text in part.to_pylist()]
                if len(ids_of) > REMEMBERED:
                    ids_of.clear()
                new = set().union(*chunks).difference(ids_of)
                matches = {chunk: [match.encode() for match in split(chunk)] for chunk in new}
                known = merges.encode(list(set().union(*matches.values())))
                for chunk, found in matches.items():
                    ids_of[chunk] = b"".join(map(known.__getitem__, found))
                rows = [b"".join(map(ids_of.__getitem__, row)) for row in chunks]
                ends = np.cumsum([0, *(len(row) // 4 for row in rows)], dtype=np.int32)
                tokens = pa.array(np.frombuffer(b"".join(rows), "<i4"))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(part)),
                     pa.ListArray.from_arrays(pa.array(ends), tokens)], names=["doc_id", "token_ids"])

    return encoded


def encode(documents: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``doc_id, token_ids`` of every row, without special tokens.

    A null or empty text has no tokens.  Repeated rows stay repeated; other columns of
    ``documents`` are ignored.
    """
    return with_texts(documents).select("doc_id", "text").mapInArrow(
        _encoder(Merges(ranks)), "doc_id long, token_ids array<int>")


def _decoder(ranks: dict[bytes, int]):
    size = np.zeros(max(ranks.values()) + 1, np.int64)
    size[list(ranks.values())] = list(map(len, ranks))
    start = np.cumsum(size) - size
    held = np.frombuffer(b"".join(sorted(ranks, key=ranks.get)), np.uint8)

    def joined(ids: np.ndarray) -> bytes:
        if len(ids) and (ids.min() < 0 or ids.max() >= len(size) or not size[ids].all()):
            raise ValueError("token id outside the rank map")
        sizes = size[ids]
        ends = np.cumsum(sizes)
        return held[np.arange(sizes.sum()) + np.repeat(start[ids] - ends + sizes, sizes)].tobytes()

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [joined(ids.values.to_numpy()) if ids.is_valid else None
                     for ids in batch.column("token_ids")]
            at = batch.schema.get_field_index("decoded")
            yield batch.set_column(at, "decoded", pa.array(texts, pa.binary()))

    return decoded


def decode(tokens: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``tokens`` with the column ``decoded``: the bytes that ``token_ids`` stand for.

    Null ids decode to null, an id outside the rank map fails.
    """
    wider = tokens.drop("decoded").selectExpr("*", "cast(null as binary) as decoded")
    return wider.mapInArrow(_decoder(ranks), wider.schema)
