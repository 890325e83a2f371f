"""Token counts, byte-level encodings and packing against the tokenizer libraries themselves."""

from __future__ import annotations

import os
import random
import struct
import zlib
from hashlib import sha256

import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from phenoweave.llm import byte_bpe, packing, token_counts

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS = f"{FOLDER}/byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def texts() -> list[str | None]:
    """Texts made up for the tests: odd white space, special strings, no spaces at all, long ones."""
    rnd = random.Random(7)
    pieces = [" ", "  ", "\n", "\t", "\x1c", "\x85", "　", "the", "Word", "'s", "é", "12", "<|endoftext|>", ",", ".", "!!", "😀"]
    mixed = ["".join(rnd.choices(pieces, k=rnd.randint(1, 60))) for _ in range(300)]
    return [None, "", " ", "x" * 3000, "the cat, it's here. " * 9000, "no\nspace" * 2000, *mixed, "the cat", "the cat"]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i if i != 3 else None, text, "x") for i, text in enumerate(texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, n_tokens string").repartition(3)


def test_token_counts_equal_the_library(documents):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    rows = {r.doc_id: r for r in token_counts.token_counts(documents, f"{FOLDER}/byte_bpe_50k.json").collect()}
    assert len(rows) == len(texts())
    for i, text in enumerate(texts()):
        row = rows[i if i != 3 else None]
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len((text or "").encode()), n, n > 512)


def test_splicing_widens_overlaps_until_chunks_align():
    tokenizer = Tokenizer.from_file(f"{FOLDER}/byte_bpe_50k.json")
    encode = lambda many: [len(e.ids) for e in tokenizer.encode_batch(many, add_special_tokens=False)]
    counter = token_counts.SplicedCounter(encode, chunk=40, overlap=4)
    for text in [t for t in texts() if t and len(t) < 5000]:
        assert counter.count(text) == encode([text])[0]


def test_encodings_equal_the_library_and_round_trip(documents):
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.read_ranks(RANKS), special_tokens={})
    rows = {r.doc_id: r for r in byte_bpe.encoded_digests(documents, RANKS).collect()}
    for i, text in enumerate(texts()):
        row, ids = rows[i if i != 3 else None], library.encode_ordinary(text or "")
        assert row.n_tokens == len(ids)
        assert row.ids_sha256 == sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert row.decoded_sha256 == sha256((text or "").encode()).hexdigest()


def test_appends_and_edits_equal_encoding_anew():
    vocabulary, rnd = byte_bpe.Vocabulary(byte_bpe.read_ranks(RANKS)), random.Random(3)
    for _ in range(200):
        data = bytes(rnd.choices(b"the rain in spain, stays", k=200))
        start = rnd.randrange(200)
        end, new = min(200, start + rnd.randrange(9)), bytes(rnd.choices(b"aeinst", k=rnd.randrange(9)))
        encoder = byte_bpe.PrefixEncoder(vocabulary, data[:150])
        encoder.append(data[150:])
        encoder.replace(start, end, new)
        assert encoder.ids() == vocabulary.merged(data[:start] + new + data[end:])


@pytest.mark.parametrize("capacity, most_open", [(2048, 1024), (16, 2)])
def test_packing_keeps_every_token_once_and_leaves_no_gaps(documents, capacity, most_open):
    tokenizer = Tokenizer.from_file(f"{FOLDER}/word_bpe_49k.json")
    packed = packing.packed_pieces(documents, f"{FOLDER}/word_bpe_49k.json", capacity, most_open=most_open)
    rows = packed.orderBy("doc_id", "piece").collect()
    by_document, by_sequence = {}, {}
    for row in rows:
        by_document.setdefault(row.doc_id, []).append(row)
        by_sequence.setdefault(row.sequence_id, []).append(row)
    for i, text in enumerate(texts()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        parts = [ids[at : at + capacity] for at in range(0, len(ids), capacity)]
        expected = [
            (n, n * capacity, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))) for n, part in enumerate(parts)
        ]
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in by_document[i if i != 3 else None]] == expected
    for pieces in by_sequence.values():
        at = 0
        for piece in sorted(pieces, key=lambda r: r.offset):
            assert piece.offset == at
            at += piece.length
        assert at <= capacity


def test_best_fit_takes_the_fullest_that_fits_and_closes_the_fullest():
    sequences = packing.OpenSequences(capacity=10, most_open=2)
    assert [sequences.place(n) for n in (6, 7, 3, 4)] == [(0, 0), (1, 0), (1, 7), (0, 6)]
    assert [sequences.place(n) for n in (6, 7, 8, 4)] == [(2, 0), (3, 0), (4, 0), (2, 6)]


def test_placement_equals_plain_best_fit():
    rnd = random.Random(7)
    for most_open in (1, 3, 20):
        sequences, open_now, started = packing.OpenSequences(100, most_open), {}, 0
        for _ in range(2000):
            size = rnd.randint(1, 100)
            sequence, offset = sequences.place(size)
            fitting = [free for free in open_now.values() if free >= size]
            if fitting:
                assert open_now[sequence] == min(fitting) and offset == 100 - min(fitting)
            else:
                assert (sequence, offset) == (started, 0)
                started += 1
                if len(open_now) == most_open:
                    fullest = min(open_now.values())
                    closed = next(s for s in reversed(sequences_by_free(open_now, fullest)) if s not in open_sequences(sequences))
                    del open_now[closed]
                open_now[sequence] = 100
            open_now[sequence] -= size
            if not open_now[sequence]:
                del open_now[sequence]
            assert set(open_now) == open_sequences(sequences)


def sequences_by_free(open_now: dict[int, int], free: int) -> list[int]:
    return [sequence for sequence, left in open_now.items() if left == free]


def open_sequences(sequences: packing.OpenSequences) -> set[int]:
    return {sequence for numbers in sequences.by_free.values() for sequence in numbers}


def test_empty_table(documents):
    none = documents.where(F.lit(False))
    assert token_counts.token_counts(none, f"{FOLDER}/byte_bpe_50k.json").count() == 0
    assert byte_bpe.encoded_digests(none, RANKS).count() == 0
    assert packing.packed_pieces(none, f"{FOLDER}/word_bpe_49k.json").count() == 0
