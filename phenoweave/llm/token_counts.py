"""Token counts of whole texts, exact for texts of any length.

A text longer than one chunk is encoded in overlapping chunks. Two neighbouring chunks are
spliced at a unit start that both of them found: such a place depends on the three characters
around it alone (see ``units``), so the tokens before it are those of the left chunk and the
tokens after it those of the right one. Where an overlap holds no common start, it is widened,
up to the whole left chunk, which then grows.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import accumulate
from operator import add

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from phenoweave.llm.units import UnitMemo


class SplicedCounter:
    """Counts tokens chunk by chunk; ``encode`` gives the token count of each of many strings."""

    def __init__(self, encode: Callable[[list[str]], list[int]], chunk: int = 1 << 16, overlap: int = 1 << 8):
        self.memo, self.chunk, self.overlap = UnitMemo(encode, add), chunk, overlap

    def count(self, text: str) -> int:
        if len(text) <= self.chunk:
            return sum(self.memo.lookup(text)[1])
        total, start, end = 0, 0, self.chunk
        left = self._encoded(text, start, end)
        while end < len(text):
            overlap = self.overlap
            while True:
                begin = max(end - overlap, start)
                right_end = min(begin + max(self.chunk, 2 * overlap), len(text))
                right = self._encoded(text, begin, right_end)
                common = left.keys() & right.keys() - {start, begin}
                if common or begin == start:
                    break
                overlap *= 2
            if common:
                start = max(common)
                total += sum(n for at, n in left.items() if at < start)
                right = {at: n for at, n in right.items() if at >= start}
            left, end = right, right_end
        return total + sum(left.values())

    def _encoded(self, text: str, start: int, end: int) -> dict[int, int]:
        """Token counts of the units of ``text[start:end]`` by where they start."""
        units, counts = self.memo.lookup(text[start:end])
        lengths = [len(units[0]), *(len(u) + 1 for u in units[1:])]
        return dict(zip(accumulate(lengths, initial=start), counts))


@lru_cache(maxsize=2)
def _counter(tokenizer_file: str) -> SplicedCounter:
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return SplicedCounter(lambda texts: list(map(len, tokenizer.encode_batch_fast(texts, add_special_tokens=False))))


def token_counts(documents: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_tokens`` and ``over_limit`` of every row of ``documents``.

    ``tokenizer_file`` is a byte-level BPE file of the ``tokenizers`` library, readable on every
    executor; counts equal those of that library without added special tokens. A null text
    counts as empty (0 bytes, 0 tokens), a null ``doc_id`` is passed on, repeated rows each get
    a row, and other columns are not read.
    """
    schema = T.StructType(
        [
            T.StructField("doc_id", documents.schema["doc_id"].dataType),
            T.StructField("n_bytes", T.LongType()),
            T.StructField("n_tokens", T.LongType()),
        ]
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(tokenizer_file)
        for batch in batches:
            texts = batch.column(1)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pc.binary_length(texts).cast(pa.int64()),
                    pa.array([counter.count(text.as_py()) for text in texts], pa.int64()),
                ],
                names=["doc_id", "n_bytes", "n_tokens"],
            )

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(count, schema).withColumn("over_limit", F.col("n_tokens") > limit)
