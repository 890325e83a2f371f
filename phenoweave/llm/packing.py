"""Pack tokenised documents into training sequences of a fixed size, best fit first.

Each task keeps a fixed number of open sequences, found by their free space through a bit set.
A piece goes where it leaves least room; if it fits nowhere and no more may be open, the
fullest one is closed. Memory is bounded whatever the number of documents.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from operator import add
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phenoweave.llm.units import UnitMemo


class OpenSequences:
    """At most ``most_open`` sequences of ``capacity`` tokens that still take pieces."""

    def __init__(self, capacity: int, most_open: int):
        self.capacity, self.most_open = capacity, most_open
        self.started = self.open = 0
        self.free_sizes = 0  # bit f is set while a sequence with f free places is open
        self.by_free: dict[int, list[int]] = defaultdict(list)

    def place(self, size: int) -> tuple[int, int]:
        """Number of the sequence that takes a piece of ``size`` tokens, and the place in it."""
        if fitting := self.free_sizes >> size:
            free = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open == self.most_open:
                self._take((self.free_sizes & -self.free_sizes).bit_length() - 1)
            free, sequence = self.capacity, self.started
            self.started += 1
        if left := free - size:
            self.by_free[left].append(sequence)
            self.free_sizes |= 1 << left
            self.open += 1
        return sequence, self.capacity - free

    def _take(self, free: int) -> int:
        sequences = self.by_free[free]
        sequence = sequences.pop()
        self.open -= 1
        if not sequences:
            self.free_sizes ^= 1 << free
        return sequence


@lru_cache(maxsize=2)
def _id_memo(tokenizer_file: str) -> UnitMemo:
    """Ids of units as little-endian unsigned 32-bit numbers.

    The tokenizer drops white space and treats what stands between on its own, so the ids of a
    text are those of its units.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    ends_word = np.zeros(max(tokenizer.get_vocab().values()) + 1, bool)
    ends_word[[number for token, number in tokenizer.get_vocab().items() if token.endswith("</w>")]] = True

    def encode(units: list[str]) -> list[bytes]:
        found = tokenizer.encode_batch_fast(units, add_special_tokens=False)
        return [pack(f"<{len(e)}I", *e.ids) for e in found]

    encode_short = lru_cache(maxsize=1 << 16)(lambda unit: encode([unit])[0])

    def encode_together(units: list[str]) -> list[bytes]:
        """Words of letters are encoded as one text, whose ids are cut where a word ends."""
        if len(units) == 1 and len(units[0]) < 32:
            return [encode_short(units[0])]
        words = [unit for unit in units if _WORD.fullmatch(unit)]
        ids = np.array(tokenizer.encode(" ".join(words), add_special_tokens=False).ids, "<u4")
        ends = (4 * np.flatnonzero(ends_word[ids]) + 4).tolist()
        if len(ends) != len(words):  # a letter that becomes several when lower-cased
            return encode(units)
        data, others = ids.tobytes(), [unit for unit in units if not _WORD.fullmatch(unit)]
        known = dict(zip(words, (data[start:end] for start, end in zip([0, *ends], ends))))
        known.update(zip(others, encode(others)))
        return [known[unit] for unit in units]

    return UnitMemo(encode_together, add)


_WORD = re.compile(" ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u024f]+")
PIECE_COLUMNS = "piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"


def packed_pieces(
    documents: DataFrame, tokenizer_file: str, capacity: int = 2048, end_id: int = 0, most_open: int = 1024
) -> DataFrame:
    """Where each piece of each document lies in sequences of at most ``capacity`` tokens.

    A document is its ids followed by ``end_id``; only one longer than ``capacity`` is cut, into
    pieces of that size and a last one that may be shorter. Returns ``doc_id``, ``piece`` (from 0),
    ``start`` (tokens of the document before it), ``length``, ``ids_crc32`` of its ids,
    ``sequence_id`` and ``offset`` in the sequence. Pieces of one batch are placed longest first.
    A null or empty text is ``end_id`` alone, a null ``doc_id`` is passed on, repeated rows are
    packed each, and other columns are not read.
    """
    schema = T.StructType([T.StructField("doc_id", documents.schema["doc_id"].dataType)])
    schema = T.StructType([*schema, *T.StructType.fromDDL(PIECE_COLUMNS)])
    end = end_id.to_bytes(4, "little")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = _id_memo(tokenizer_file)
        sequences = OpenSequences(capacity, most_open)
        first_id = TaskContext.get().partitionId() << 40
        for batch in batches:
            pieces = []
            for row, text in enumerate(batch.column(1)):
                ids = b"".join(memo.lookup(text.as_py().replace("\n", " "))[1]) + end  # white space has no ids
                for number, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    pieces.append((row, number, at // 4, len(part) // 4, zlib.crc32(part)))
            pieces.sort(key=lambda piece: -piece[3])
            placed = [sequences.place(piece[3]) for piece in pieces]
            rows, *columns = zip(*pieces) if pieces else [()] * 5
            columns += [[first_id + sequence for sequence, _ in placed], [offset for _, offset in placed]]
            arrays = [pa.array(c, pa.int32() if i == 0 else pa.int64()) for i, c in enumerate(columns)]
            ids_of_rows = batch.column(0).take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays([ids_of_rows, *arrays], names=schema.names)

    return documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(place, schema)
