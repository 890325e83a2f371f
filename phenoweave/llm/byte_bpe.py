"""Byte-level BPE by dynamic programming over prefixes.

Every prefix of a byte string has one valid last token: the one token that ends the prefix and
may follow the last token of what stands before it. Storing that token for each prefix is
enough to read off the encoding, to append bytes without encoding anything again, and to
encode only the surroundings of an edit.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phenoweave.llm.units import UnitMemo, bounded_pieces

#: What a text is split into before merging; no token reaches across two matches.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

_NEVER = 1 << 62  # above every rank


class Vocabulary:
    """Tokens by rank, and which token may follow which."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        #: Every end of a token, with its rank if it is a token itself, else -1.
        self.ends = {token[i:]: -1 for token in ranks for i in range(len(token))} | ranks
        #: Answers of ``may_follow`` for pairs met so far, by both ranks in one number.
        self.pairs: dict[int, bool] = {}
        self._edges: dict[int, tuple[list, list] | None] = {}

    def merged(self, data: bytes, edges: list[tuple[bytes, bytes, int]] | None = None) -> list[int]:
        """Ranks after merging the neighbours of lowest rank first; for strings of a few bytes.

        ``edges`` gets the first and last part before each merge, and the rank of that merge.
        """
        parts = [data[i : i + 1] for i in range(len(data))]
        while len(parts) > 1:
            pairs = [self.ranks.get(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
            lowest = min(pairs)
            if lowest == _NEVER:
                break
            if edges is not None:
                edges.append((parts[0], parts[-1], lowest))
            at = pairs.index(lowest)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return [self.ranks[part] for part in parts]

    def _edge_parts(self, token: int) -> tuple[list[tuple[bytes, int]], list[tuple[bytes, int]]] | None:
        """First and last parts of ``token`` while it is merged, each with the rank that ends it.

        None for a token that merging never makes.
        """
        if token not in self._edges:
            data, edges = self.tokens[token], []
            made = self.merged(data, edges) == [token]
            edges.append((data, data, _NEVER))
            firsts, lasts = ({edge[side]: edge[2] for edge in edges} for side in (0, 1))
            self._edges[token] = (list(firsts.items()), list(lasts.items())) if made else None
        return self._edges[token]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` stay as they are when their bytes are merged together.

        A negative ``left`` stands for the start of the string. They do unless, at some time, the last part of the left one and the first part of the
        right one form a token of lower rank than the merges that take these parts away. Of two
        merges of one rank the one further left comes first.
        """
        if (after := self._edge_parts(right)) is None:
            return False
        if left < 0:
            return True
        lasts, firsts = self._edge_parts(left)[1], after[0]
        i = j = 0
        while True:
            (last, last_until), (first, first_until) = lasts[i], firsts[j]
            across = self.ranks.get(last + first, _NEVER)
            if across < last_until and across <= first_until:
                return False
            if last_until == first_until == _NEVER:
                return True
            if last_until <= first_until:
                i += 1
            else:
                j += 1

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


class PrefixEncoder:
    """The encoding of a byte string that can grow and change."""

    def __init__(self, vocabulary: Vocabulary, data: bytes = b""):
        self.vocabulary, self.data = vocabulary, b""
        self.last: list[int] = []
        self.append(data)

    def append(self, more: bytes) -> None:
        self.data += more
        self._extend(len(self.data))

    def _extend(self, stop: int) -> None:
        """Find the last token of every prefix of up to ``stop`` bytes.

        Tries the previous last token with the new byte first, then ever longer ends; only one
        token is valid, so the order does not matter.
        """
        ends, pairs, data, last = self.vocabulary.ends, self.vocabulary.pairs, self.data, self.last
        if len(pairs) > 500_000:
            pairs.clear()
        begin = len(last) - len(self.vocabulary.tokens[last[-1]]) if last else 0
        for end in range(len(last) + 1, stop + 1):
            start, next_start = begin, end - 1
            while True:
                token = ends.get(data[start:end], -1)
                if token >= 0:
                    left = last[start - 1] if start else -1
                    pair = (left + 1) << 32 | token
                    follows = pairs.get(pair)
                    if follows is None:
                        follows = pairs[pair] = self.vocabulary.may_follow(left, token)
                    if follows:
                        break
                if next_start < 0:
                    raise ValueError(f"the vocabulary cannot spell byte {data[end - 1]}")
                start, next_start = next_start, next_start - 1
            last.append(token)
            begin = start

    def replace(self, start: int, end: int, new: bytes) -> None:
        """Put ``new`` in place of ``data[start:end]``; encodes on until the old tokens fit again."""
        old, shift = self.last, len(new) - (end - start)
        self.data = self.data[:start] + new + self.data[end:]
        self.last = old[:start]
        longest = max(map(len, self.vocabulary.ranks))
        same = 0
        while len(self.last) < len(self.data) and same < longest:
            self._extend(len(self.last) + 1)
            at = len(self.last) - 1
            same = same + 1 if at >= start + len(new) and self.last[at] == old[at - shift] else 0
        self.last += old[len(self.last) - shift :] if len(self.last) < len(self.data) else []

    def ids(self) -> list[int]:
        found, end = [], len(self.data)
        while end:
            found.append(self.last[end - 1])
            end -= len(self.vocabulary.tokens[found[-1]])
        return found[::-1]


class TextEncoder:
    """Encodes texts match by match of ``SPLIT_PATTERN``."""

    def __init__(self, vocabulary: Vocabulary):
        import regex

        self.vocabulary = vocabulary
        self.split = regex.compile(SPLIT_PATTERN).findall

    def encode(self, text: str) -> list[int]:
        return [token for match in self.split(text) for token in self._encode_match(match)]

    def _encode_match(self, match: str) -> list[int]:
        data = match.encode()
        token = self.vocabulary.ranks.get(data)
        return [token] if token is not None else PrefixEncoder(self.vocabulary, data).ids()


def read_ranks(ranks_file: str) -> dict[bytes, int]:
    """The tokens of a file with one base64 token and its rank on each line."""
    with open(ranks_file, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


@lru_cache(maxsize=2)
def _memo(ranks_file: str) -> tuple[UnitMemo, dict[str, bytes]]:
    """Decimal ids of units, joined by spaces, and the bytes of each decimal id."""
    encoder = TextEncoder(Vocabulary(read_ranks(ranks_file)))
    tokens = {str(rank): token for rank, token in encoder.vocabulary.tokens.items()}
    memo = UnitMemo(lambda units: [" ".join(map(str, encoder.encode(u))) for u in units], lambda a, b: f"{a} {b}")
    return memo, tokens


def encoded_digests(documents: DataFrame, ranks_file: str) -> DataFrame:
    """Encode and decode every text; return ``doc_id``, ``n_tokens`` and digests of ids and bytes.

    ``ids_sha256`` is taken over the decimal ids joined by one space, ``decoded_sha256`` over the
    bytes that the ids decode to; it equals the digest of the text. A null text counts as empty,
    a null ``doc_id`` is passed on, repeated rows each get a row, and other columns are not read.
    ``ranks_file`` must be readable on every executor.
    """
    schema = T.StructType(
        [
            T.StructField("doc_id", documents.schema["doc_id"].dataType),
            T.StructField("n_tokens", T.LongType()),
            T.StructField("ids_sha256", T.StringType()),
            T.StructField("decoded_sha256", T.StringType()),
        ]
    )

    def digest(text: str) -> tuple[int, str, str]:
        memo, tokens = _memo(ranks_file)
        total, encoded, decoded = 0, sha256(), sha256()
        for piece in bounded_pieces(text, 1 << 18) if text else ():
            ids = " ".join(memo.lookup(piece)[1])
            numbers = ids.split(" ")
            encoded.update(f" {ids}".encode() if total else ids.encode())
            decoded.update(b"".join(map(tokens.__getitem__, numbers)))
            total += len(numbers)
        return total, encoded.hexdigest(), decoded.hexdigest()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = zip(*[digest(text.as_py()) for text in batch.column(1)]) if batch.num_rows else ([], [], [])
            arrays = [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.string(), pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *arrays], names=schema.names)

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(encode, schema)
