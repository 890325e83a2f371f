"""Passages that repeat, word for word or nearly, within and across documents.

A passage is a run of five-word shingles. Under one hash function, a Cartesian tree over the
shingle hashes of a text groups all its passages of the least length or more by their smallest
hash: each node of the tree whose span is long enough is a *compact window*, and every passage
inside the window that holds the node has this smallest hash. Similar passages share it under
most functions. Among the
windows with the same smallest hash, each is first linked to the first of them. Links of two
documents that agree on how far the texts are shifted are joined into one stretch, and stretches are
compared shingle by shingle. Where a window is not like the first of its smallest hash, it is compared
with all others that may be like it, until every two alike ones are connected and each has a link to an
earlier one, if it is like any. So the number of links grows with that of windows, not with its square.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from phenoweave.llm.components import components

SHINGLE = 5
_SEEDS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93], np.uint64)
_POWERS = np.uint64(0x9E3779B97F4A7C15), np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_WORDS = re.compile(rb"[^\x20\x09-\x0D]+")


def _mixed(numbers: np.ndarray) -> np.ndarray:
    """Spread 64-bit numbers so that all their bits depend on each other."""
    numbers = (numbers ^ (numbers >> np.uint64(32))) * _SEEDS[0]
    return (numbers ^ (numbers >> np.uint64(29))) * _SEEDS[1]


def word_hashes(text: str) -> np.ndarray:
    """Hash of each word of ``text``; case is ignored."""
    words = text.encode().lower().split()
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def shingle_hashes(each: np.ndarray) -> np.ndarray:
    """Hash of the shingle that starts at each word, from the words' hashes; the last four are meaningless.

    In a run of one word the shingles would all be the same; each is told apart by its place in the run.
    """
    rolled = each.copy()
    for step in range(1, SHINGLE):
        rolled *= _SEEDS[2]
        rolled[: len(each) - step] += each[step:]
    places = np.arange(len(rolled))
    changed = np.append(True, rolled[1:] != rolled[:-1])[: len(rolled)]
    rolled += (places - np.maximum.accumulate(np.where(changed, places, 0))).astype(np.uint64)
    return _mixed(rolled)


def _sliding(pick: Callable, values: np.ndarray, length: int) -> np.ndarray:
    """``pick`` over every run of ``length`` values."""
    done = 1
    while done < length:
        step = min(done, length - done)
        values = pick(values[:-step], values[step:])
        done += step
    return values


def compact_windows(values: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First place, centre and last place of every compact window of at least ``length`` values.

    A value of 0 ends windows; the first and last value must be 0. Only centres that are smallest
    in some run of ``length`` values can have such a window, so the tree is built over these.
    """
    smallest = np.pad(_sliding(np.minimum, values, length), length - 1)
    places = np.flatnonzero(_sliding(np.maximum, smallest, length) == values)
    first, last = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
    open_nodes: list[tuple[int, int]] = []
    for i, (value, place) in enumerate(zip(values[places].tolist(), places.tolist())):
        while open_nodes and open_nodes[-1][0] > value:
            last[open_nodes.pop()[1]] = place - 1
        first[i] = places[open_nodes[-1][1]] + 1 if open_nodes else 0
        open_nodes.append((value, i))
    good = (values[places] > 0) & (last - first + 1 >= length)
    return first[good], places[good], last[good]


def _windows_of(rows: list[tuple[int, int, np.ndarray]], length: int) -> pa.RecordBatch:
    """Windows of some documents under every function, with copies already linked among themselves.

    Copies have the same text around the centre, so what is like one of them is like all.

    ``place`` holds the centre in its upper half, then how far to look to both sides: less than
    ``length``, as every passage has a centre in each run of so many shingles, but for joined copies.
    """
    starts = np.cumsum([1, *(len(hashes) for _, _, hashes in rows)])
    shingles = np.concatenate([np.zeros(1, np.uint64), *(hashes for _, _, hashes in rows)])
    ends = (starts[1:, None] - np.arange(1, SHINGLE)).ravel()
    functions = [_mixed(shingles ^ seed) | np.uint64(1) for seed in _SEEDS]
    for values in functions:
        values[ends] = values[0] = 0
    up, down = (np.cumprod(np.full(len(shingles), power)) for power in _POWERS)
    sums = np.cumsum(np.append(np.uint64(0), shingles * up))
    parts = []
    for values in functions:
        first, centre, last = compact_windows(values, length)
        row = np.searchsorted(starts, centre, "right") - 1
        start, end = np.maximum(first, centre - length + 1), np.minimum(last, centre + length - 1) + 1
        around = _mixed((sums[end] - sums[start]) * down[start]) ^ ((centre - start) << 32 | (end - centre)).view(np.uint64)
        before, after = (np.minimum(reach, length - 1) for reach in (centre - first, last - centre))
        parts.append((values[centre].view(np.int64), around, row, centre - starts[row], before, after))
    columns = [np.concatenate(column) for column in zip(*parts)]
    ids, text_hashes = (np.array([row[i] for row in rows], np.int64) for i in (0, 1))
    order = np.lexsort((columns[3], text_hashes[columns[2]], ids[columns[2]], columns[1], columns[0]))
    key, around, row, centre, before, after = (column[order] for column in columns)

    copy = np.flatnonzero((key[1:] == key[:-1]) & (around[1:] == around[:-1])) + 1
    alone = np.setdiff1d(np.arange(len(order)), copy, assume_unique=True)
    copy, left, right = _joined_copies(copy, row, centre, before, after)
    own_key = _mixed(_mixed((key[copy] ^ ids[row[copy]]).view(np.uint64)) + centre[copy].view(np.uint64)).view(np.int64)
    taken = np.concatenate([alone, copy - 1, copy])
    reach = [np.concatenate([old[alone], new, new]) for old, new in ((before, left), (after, right))]
    place = centre[taken] << 32 | reach[0] << 16 | reach[1]
    key = np.concatenate([key[alone], own_key, own_key])
    found = (key, ids[row[taken]], text_hashes[row[taken]], place)
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(column).cast(kind) for column, kind in zip(found, kinds)], names=_WINDOW.names)


def _joined_copies(
    copy: np.ndarray, row: np.ndarray, centre: np.ndarray, before: np.ndarray, after: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Links between windows and the ones before them, one for each stretch of text.

    Links of the same two texts and the same shift are one stretch. Those that stay reach as far
    to both sides as all of them together; a stretch is cut every 32,768 shingles, so that this
    fits 16 bits.
    """
    stretch = np.array([row[copy - 1], row[copy], centre[copy] - centre[copy - 1], centre[copy] >> 15])
    order = np.lexsort(stretch)
    copy, stretch = copy[order], stretch[:, order]
    first = np.flatnonzero(np.append(True, (stretch[:, 1:] != stretch[:, :-1]).any(0))[: len(copy)])
    if not len(first):
        return copy, copy, copy
    number = np.repeat(np.arange(len(first)), np.diff(first, append=len(copy)))
    start = np.minimum.reduceat(centre[copy] - np.minimum(before[copy - 1], before[copy]), first)[number]
    end = np.maximum.reduceat(centre[copy] + np.minimum(after[copy - 1], after[copy]), first)[number]
    return copy[first], (centre[copy] - start)[first], (end - centre[copy])[first]


class _Columns:
    def __init__(self, ddl: str):
        self.ddl, self.names = ddl, [column.split()[0] for column in ddl.split(", ")]


_WINDOW = _Columns("key long, doc_id long, text_hash int, place long")
_STRETCH = _Columns("pair long, side int, doc_id long, text_hash int, start long, place long, words binary")
_LINK = _Columns("doc_id long, text_hash int, place long, other_id long, other_hash int, other_place long")
_PASSAGE = _Columns(
    "doc_id long, text_hash int, start_word long, n_words long, other_doc_id long, other_hash int, other_start_word long, similarity double"
)


def _windows(texts: DataFrame, length: int, slab: int = 1 << 19) -> DataFrame:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for doc_id, text_hash, text in zip(*batch.columns):
                words = word_hashes(text.as_py())
                if len(words) < length + SHINGLE - 1:
                    continue
                rows.append((doc_id.as_py(), text_hash.as_py(), shingle_hashes(words)))
                size += len(words)
                if size > slab:
                    yield _windows_of(rows, length)
                    rows, size = [], 0
        if rows:
            yield _windows_of(rows, length)

    return texts.mapInArrow(find, _WINDOW.ddl)


def alike_partners(regions: list[tuple[int, np.ndarray]], wanted: list[int], length: int, least: float) -> Iterator[tuple[int, int]]:
    """Links between alike regions, each its centre and shingles; those not ``wanted`` are connected already.

    Every ``wanted`` region becomes connected with all that are like it, and is linked to an earlier one if
    it is like any. Alike regions that need no link for this are not compared.

    A run of ``length`` alike shingles around the centre covers half of them on one side of it at
    least. So few of these are not shared that candidates hold one of the rarest in either half.
    """
    if not wanted:
        return
    needed = _needed(length, least)
    ends = np.cumsum([len(shingles) for _, shingles in regions])
    _, kinds, counts = np.unique(np.concatenate([shingles for _, shingles in regions]), return_inverse=True, return_counts=True)
    holders = np.searchsorted(ends, np.argsort(kinds, kind="stable"), "right")
    after, half = np.cumsum(counts), (length + 1) // 2
    numbers = np.arange(len(regions))
    waiting = np.isin(numbers, wanted)
    group, repeats, connected = np.where(waiting, numbers, -1), ~waiting, ~waiting

    def useful(i: int, others: np.ndarray) -> np.ndarray:
        first_link = np.where(others > i, ~repeats[others], not repeats[i])
        return others[(waiting[others] | connected[others]) & ((group[others] != group[i]) | first_link)]

    for i in sorted(wanted):
        waiting[i] = False
        centre, shingles = regions[i]
        own = kinds[ends[i] - len(shingles) : ends[i]]
        halves = (own[max(0, centre - half + 1) : centre + 1], own[centre : centre + half])
        rarest = {kind for side in halves if len(side) == half for kind in side[np.argsort(counts[side])[: length - needed + 1]].tolist()}
        held = [holders[after[kind] - counts[kind] : after[kind]] for kind in rarest if counts[kind] > 1]
        if not held:
            continue
        candidates, n_shared = np.unique(useful(i, np.concatenate(held)), return_counts=True)
        candidates = candidates[np.lexsort((-n_shared, candidates > i))]
        for start, end in zip(*_growing(len(candidates))):
            tried = useful(i, candidates[start:end]).tolist()
            pairs = [_aligned(regions[i], regions[j]) for j in tried]
            for k in np.flatnonzero(may_be_alike(pairs, length, needed)).tolist() if pairs else ():
                j = tried[k]
                if len(useful(i, np.array([j]))) and any(similar_runs(*pairs[k], length, least)):
                    repeats[max(i, j)] = True
                    group[group == group[j]] = group[i]
                    yield i, j


def _aligned(this: tuple[int, np.ndarray], other: tuple[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The shingles of two regions from the same distance before their centres on."""
    left = min(this[0], other[0])
    return this[1][this[0] - left :], other[1][other[0] - left :]


def _growing(n: int) -> tuple[list[int], list[int]]:
    """Starts and ends of slices of ``n``, each larger than the one before, up to 512."""
    ends = [2]
    while ends[-1] < n:
        ends.append(ends[-1] + min(512, 3 * ends[-1]))
    return [0, *ends[:-1]], ends


_TEXT = ("doc_id", "text_hash")


def _shared_windows(windows: DataFrame) -> DataFrame:
    """Windows whose key others have too, with the number ``n`` of these and the ``first`` of them."""
    window = F.struct(*_TEXT, "place")
    by_key = Window.partitionBy("key")
    first = F.first(window).over(by_key.orderBy(*_TEXT, "place"))
    return windows.withColumns({"first": first, "n": F.count("*").over(by_key)}).where("n > 1").checkpoint()


def _first_links(shared: DataFrame) -> DataFrame:
    """Each window with the first one of its key."""
    other = (F.col("first.doc_id").alias("other_id"), F.col("first.text_hash").alias("other_hash"), F.col("first.place").alias("other_place"))
    return shared.where(F.struct(*_TEXT, "place") != F.col("first")).select(*_TEXT, "place", *other)


def _other_links(words: DataFrame, shared: DataFrame, found: DataFrame, length: int, least: float) -> DataFrame:
    """Links of every window that is not like the first one of its key, as far as ``found`` tells."""
    this, other = (*_TEXT, "start_word"), ("other_doc_id", "other_hash", "other_start_word")
    sides = [
        found.select(*(F.col(name).alias(as_) for name, as_ in zip(a + b, this + other)), "n_words")
        for a, b in ((this, other), (other, this))
    ]
    run = F.struct(*other[:2], (F.col("start_word") - F.col(other[2])).alias("shift"), "start_word", "n_words")
    runs = sides[0].union(sides[1]).groupBy(*_TEXT).agg(F.collect_set(run).alias("runs"))
    centre, first_centre = F.shiftright("place", 32), F.shiftright("first.place", 32)
    alike = F.exists("runs", lambda run: (
        (run["other_doc_id"] == F.col("first.doc_id")) & (run["other_hash"] == F.col("first.text_hash"))
        & (run["shift"] == centre - first_centre)
        & (run["start_word"] <= centre) & (centre < run["start_word"] + run["n_words"])
    ))
    judged = shared.where("n > 2").join(runs, list(_TEXT), "left")
    judged = judged.select(
        "key", *_TEXT, "place", (F.coalesce(alike, F.lit(False)) | (F.struct(*_TEXT, "place") == F.col("first"))).alias("settled")
    )
    open_keys = judged.where("not settled").select("key").distinct()
    reach = lambda shift: F.least(F.shiftright("place", shift).bitwiseAND(F.lit(0xFFFF)), F.lit(length - 1))
    region = F.struct(
        F.col("key").alias("pair"), F.col("settled").cast("int").alias("side"),
        (centre - reach(16)).alias("start"), (centre + reach(0) + 1).alias("end"), F.col("place"),
    )
    regions = _read_stretches(words, judged.join(open_keys, "key", "left_semi").select(*_TEXT, region.alias("stretch")))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_keys(batches):
            left, right = region_links(*(table[name].to_numpy() for name in ("pair", "side", "start", "place")), table["words"].to_pylist(), length, least)
            windows = table.select(_LINK.names[:3])
            columns = [column.combine_chunks() for side in (left, right) for column in windows.take(pa.array(side)).columns]
            yield pa.RecordBatch.from_arrays(columns, names=_LINK.names)

    order = ("pair", *_TEXT, "place")
    return regions.repartition("pair").sortWithinPartitions(*order).mapInArrow(link, _LINK.ddl)


def _whole_keys(batches: Iterator[pa.RecordBatch], least_rows: int = 1 << 13) -> Iterator[pa.Table]:
    """Rows sorted by their first column, in tables that hold all rows of each of its values."""
    waiting, n_rows, enough = [], 0, least_rows
    for batch in batches:
        waiting.append(batch)
        n_rows += len(batch)
        if n_rows >= enough:
            table = pa.Table.from_batches(waiting)
            keys = table.column(0).to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield table.slice(0, cut)
            waiting, n_rows = table.slice(cut).to_batches(), n_rows - cut
            enough = max(least_rows, 2 * n_rows)
    if n_rows:
        yield pa.Table.from_batches(waiting)


def region_links(
    key: np.ndarray, settled: np.ndarray, start: np.ndarray, place: np.ndarray, words: list[bytes], length: int, least: float
) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the regions to link, for regions sorted by key; see :func:`alike_partners`.

    Links still have to be compared: where only two regions of a key are left, they are linked unseen.
    Copies are linked to the first of them only. Most other regions hold too few shingles that any other of
    their key has, and are left out at once; that may leave others without a partner in turn.
    """
    n, centre = len(key), (place >> 32) - start
    sizes = np.fromiter(map(len, words), np.int64, n) // 2 - SHINGLE + 1
    shingles = np.concatenate(_shingles(words))
    ends = np.cumsum(sizes)
    begins = ends - sizes
    row = np.repeat(np.arange(n), sizes)
    own = _mixed(key.view(np.uint64))
    within = (np.arange(len(row)) - begins[row]).astype(np.uint64)
    same = np.add.reduceat(_mixed(shingles + within * _SEEDS[3]), begins) ^ _mixed(own + (centre << 32 | sizes).view(np.uint64))
    _, first, number = np.unique(same, return_index=True, return_inverse=True)
    done = (np.bincount(number, settled) > 0)[number]
    original = first[number]
    copy = np.flatnonzero((original != np.arange(n)) & ((settled == 0) | (settled[original] == 0)))
    links = [(copy, original[copy])]

    needed, shingles = _needed(length, least), shingles ^ own[row]
    kept, before = original == np.arange(n), n + 1
    while before > (before := int(kept.sum())):
        taken = kept[row]
        row, shingles = row[taken], shingles[taken]
        shared = np.cumsum(np.append(0, _counted(shingles) > 1))
        hit = row[: max(0, len(row) - length + 1)]
        hit = hit[(shared[length:] - shared[:-length] >= needed) & (hit == row[length - 1 :])] if len(hit) else hit
        kept = np.bincount(hit, minlength=n) > 0
        kept &= np.isin(key, key[kept & ~done])
    left = np.flatnonzero(kept)
    texts = np.split(shingles[kept[row]], np.cumsum(sizes[left])[:-1]) if len(left) else []
    for group in np.split(np.arange(len(left)), np.flatnonzero(np.diff(key[left])) + 1):
        if len(group) == 2:
            links.append((left[group[1:]], left[group[:1]]))
            continue
        regions = [(int(centre[left[i]]), texts[i]) for i in group]
        found = list(alike_partners(regions, np.flatnonzero(~done[left[group]]).tolist(), length, least))
        if found:
            links.append(tuple(left[group[0] + np.array(found).T]))
    return tuple(np.concatenate(side) for side in zip(*links))


def _slots(values: np.ndarray, n_bits: int) -> np.ndarray:
    return (values & np.uint64((1 << n_bits) - 1)).view(np.int64)


def _counted(values: np.ndarray) -> np.ndarray:
    """How often each of some hashes occurs; for a few, somewhat more."""
    slots = _slots(values, len(values).bit_length() + 2)
    return np.bincount(slots)[slots] if len(slots) else slots


def _may_be_in(values: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which hashes are among ``others``; a few more may seem so."""
    n_bits = len(others).bit_length() + 2
    taken = np.zeros(1 << n_bits, bool)
    taken[_slots(others, n_bits)] = True
    return taken[_slots(values, n_bits)]


def _stretches(links: DataFrame) -> DataFrame:
    """Both sides of every pair of stretches that links join."""
    low = lambda place, shift: F.shiftright(place, shift).bitwiseAND(F.lit(0xFFFF))
    this, other = (
        F.struct(F.col(doc_id).alias("doc_id"), F.col(text_hash).alias("text_hash"), F.shiftright(place, 32).alias("centre"))
        for doc_id, text_hash, place in (_LINK.names[:3], _LINK.names[3:])
    )
    linked = links.where(this != other)
    swap = this < other
    left, right = (F.least(low("place", shift), low("other_place", shift)) for shift in (16, 0))
    pairs = linked.select(
        F.when(swap, other).otherwise(this).alias("a"), F.when(swap, this).otherwise(other).alias("b"),
        left.alias("left"), right.alias("right"),
    )
    keys = ["a.doc_id", "a.text_hash", "b.doc_id", "b.text_hash"]
    shift = F.col("a.centre") - F.col("b.centre")
    joined = pairs.groupBy(*(F.col(k).alias(k.replace(".", "_")) for k in keys), shift.alias("shift")).agg(
        F.min(F.col("a.centre") - F.col("left")).alias("start"),
        F.max(F.col("a.centre") + F.col("right") + 1).alias("end"),
    )
    pair = F.xxhash64(*(k.replace(".", "_") for k in keys), "shift").alias("pair")
    side = lambda number, name, shift: F.struct(
        F.col(f"{name}_doc_id").alias("doc_id"), F.col(f"{name}_text_hash").alias("text_hash"),
        F.struct(
            pair, F.lit(number).alias("side"), (F.col("start") - shift).alias("start"), (F.col("end") - shift).alias("end"),
            F.lit(0).cast("long").alias("place"),
        ).alias("stretch"),
    )
    sides = F.array(side(0, "a", F.lit(0)), side(1, "b", F.col("shift")))
    return joined.select(F.explode(sides).alias("s")).select("s.*")


def _words(texts: DataFrame) -> DataFrame:
    """The words of every text as hashes of 16 bits each."""
    kinds = [pa.int64(), pa.int32(), pa.binary()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [word_hashes(text.as_py()).astype(np.uint16).tobytes() for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(words, kinds[2])], names=["doc_id", "text_hash", "words"])

    return texts.mapInArrow(read, "doc_id long, text_hash int, words binary").dropDuplicates(list(_TEXT)).checkpoint()


def _read_stretches(words: DataFrame, stretches: DataFrame) -> DataFrame:
    """The words of every stretch, as hashes."""
    kinds = pa.schema(list(zip(_STRETCH.names, [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()])))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for doc_id, text_hash, data, wanted in zip(*(column.to_pylist() for column in batch.columns)):
                found += [
                    (w["pair"], w["side"], doc_id, text_hash, w["start"], w["place"], data[2 * w["start"] : 2 * (w["end"] + SHINGLE - 1)])
                    for w in wanted
                ]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*found), kinds.types)] if found else [pa.array([], k) for k in kinds.types]
            yield pa.RecordBatch.from_arrays(columns, schema=kinds)

    by_text = stretches.groupBy(*_TEXT).agg(F.collect_list("stretch").alias("stretches"))
    return words.join(by_text, list(_TEXT)).mapInArrow(read, _STRETCH.ddl)


def _needed(length: int, least: float) -> int:
    """Shingles that two runs of ``length`` must share to have a similarity of ``least``."""
    return int(np.ceil(2 * least / (1 + least) * length - 1e-9))


def may_be_alike(pairs: list[tuple[np.ndarray, np.ndarray]], length: int, needed: int) -> np.ndarray:
    """Which aligned pairs have a place where each of ``length`` shingles shares ``needed`` with the other side."""
    sizes = np.array([min(len(a), len(b)) for a, b in pairs], np.int64)
    if sizes.sum() < length:
        return np.zeros(len(pairs), bool)
    number = np.repeat(np.arange(len(pairs)), sizes)
    own = _mixed(number.astype(np.uint64) + np.uint64(1))
    a, b = (np.concatenate([pair[side][:size] for pair, size in zip(pairs, sizes)]) ^ own for side in (0, 1))
    counts = [np.cumsum(np.append(0, _may_be_in(*sides))) for sides in ((a, b), (b, a))]
    shared = np.minimum(*(count[length:] - count[:-length] for count in counts))
    hit = number[: len(shared)][(shared >= needed) & (number[: len(shared)] == number[length - 1 :])]
    return np.bincount(hit, minlength=len(pairs)) > 0


def similar_runs(a: np.ndarray, b: np.ndarray, length: int, least: float) -> Iterator[tuple[int, int, float]]:
    """Start, end and Jaccard similarity of the runs in which two aligned stretches are alike.

    A run joins all places where ``length`` shingles of each side have a similarity of at least
    ``least``, as far as shingles found anywhere on the other side tell, and ends with shared shingles; its own similarity is exact.
    Where that is too low, the run is split at its widest gap, or in the middle, and its parts are judged.
    """
    if min(len(a), len(b)) < length:
        return
    size = min(len(a), len(b))
    a, b = a[:size], b[:size]
    needed = _needed(length, least)
    held = a.tolist(), b.tolist()
    common = [np.fromiter(map(set(other).__contains__, side), bool, size) for side, other in (held, held[::-1])]
    counts = [np.cumsum(np.append(0, found)) for found in common]
    shared = np.minimum(*(count[length:] - count[:-length] for count in counts))
    places = np.flatnonzero(shared >= needed)
    runs = np.split(places, np.flatnonzero(np.diff(places) > length) + 1)[::-1] if len(places) else []
    while runs:
        run = runs.pop()
        inside = int(run[0]) + np.flatnonzero((common[0] | common[1])[run[0] : run[-1] + length])
        start, end = int(inside[0]), int(inside[-1]) + 1
        start = max(0, min(start, end - length))
        end = max(end, start + length)
        sides = [set(side[start:end]) for side in held]
        similarity = len(sides[0] & sides[1]) / len(sides[0] | sides[1])
        if similarity >= least:
            yield start, end, similarity
        elif len(run) > 1:
            gaps = np.diff(run)
            cut = (int(gaps.argmax()) if gaps.max() > 1 else len(gaps) // 2) + 1
            runs += [run[cut:], run[:cut]]


def _shingles(stretches: list[bytes]) -> list[np.ndarray]:
    """The shingles of each stretch of word hashes; a word between them keeps stretches apart."""
    found = shingle_hashes(np.frombuffer(b"\0\0".join(stretches), np.uint16).astype(np.uint64))
    ends = np.cumsum([len(words) // 2 + 1 for words in stretches]) - SHINGLE
    return [found[end - len(words) // 2 + SHINGLE - 1 : end] for end, words in zip(ends.tolist(), stretches)]


def _compare(stretches: DataFrame, length: int, least: float) -> DataFrame:
    needed = _needed(length, least)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        waiting, size = [], 0
        for _, pair in groupby(rows, key=itemgetter(0)):
            sides = {row[1]: row for row in pair}
            waiting.append((sides[0], sides[1]))
            size += len(sides[0][-1])
            if size > 1 << 20:
                yield from judged(waiting)
                waiting, size = [], 0
        yield from judged(waiting)

    def judged(waiting: list[tuple]) -> Iterator[pa.RecordBatch]:
        texts, found = list(zip(*(_shingles([sides[i][-1] for sides in waiting]) for i in (0, 1)))), []
        for k in np.flatnonzero(may_be_alike(texts, length, needed)).tolist():
            (_, _, doc_id, text_hash, start, *_), (_, _, other_id, other_hash, other_start, *_) = waiting[k]
            for s, e, alike in similar_runs(*texts[k], length, least):
                found.append((doc_id, text_hash, start + s, e - s + SHINGLE - 1, other_id, other_hash, other_start + s, alike))
        if found:
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.float64())
            columns = [pa.array(column, kind) for column, kind in zip(zip(*found), kinds)]
            yield pa.RecordBatch.from_arrays(columns, names=_PASSAGE.names)

    return stretches.repartition("pair").sortWithinPartitions("pair", "side").mapInArrow(compare, _PASSAGE.ddl)


def _keyed(documents: DataFrame) -> DataFrame:
    """Whole rows of ``documents``, with what tells their texts apart."""
    return documents.select(F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_hash"))


def _repeats(keyed: DataFrame, least_words: int, least: float) -> DataFrame:
    length = least_words - SHINGLE + 1
    texts = keyed.select(*_TEXT, "row.text").dropna()
    words, shared = _words(texts), _shared_windows(_windows(texts, length))
    compared = lambda links: _compare(_read_stretches(words, _stretches(links)), length, least).checkpoint()
    found = compared(_first_links(shared))
    return found.union(compared(_other_links(words, shared, found, length, least)))


def repeated_passages(documents: DataFrame, least_words: int = 50, least: float = 0.8) -> DataFrame:
    """Passages that repeat one of a document with a smaller id, or an earlier one of their own.

    Returns ``doc_id``, ``start_word`` (from 0), ``n_words``, ``other_doc_id``,
    ``other_start_word``, ``similarity``, the Jaccard similarity of the five-word shingles,
    which is at least ``least``, and ``group_id``, the smallest id among all documents that repeated
    passages connect. Passages have ``least_words`` words or more; case is ignored.
    Of many documents that share a passage, each is paired with one or a few others, so that all
    are connected. ``doc_id`` must be a whole number. Rows without an id or a text take no part,
    repeated rows count once, and other columns are not read. An empty table gives no rows.
    """
    keyed = _keyed(documents.select("doc_id", "text"))
    found = _repeats(keyed, least_words, least).drop("text_hash", "other_hash").distinct().checkpoint()
    groups = components(found.select("doc_id", "other_doc_id")).select(F.col("node").alias("doc_id"), F.col("root").alias("group_id"))
    return found.join(groups, "doc_id", "left").withColumn("group_id", F.coalesce("group_id", "doc_id"))


def without_words(text: str, runs: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``runs``, given as first word and number of words."""
    data = text.encode()
    words = [match.span() for match in _WORDS.finditer(data)]
    kept, at = [], 0
    for first, count in sorted(runs):
        start, end = words[first][0], words[first + count - 1][1]
        if end > at:
            kept.append(data[at : max(at, start)])
            at = end
    return b"".join([*kept, data[at:]]).decode()


def without_repeats(documents: DataFrame, least_words: int = 50, least: float = 0.8) -> DataFrame:
    """``documents`` with every repeated passage cut out of ``text``, but for its first occurrence.

    All rows and columns stay; ``n_chars``, if there is one, is counted anew where text was cut. Texts
    without repeats, null ones and those without an id stay as they are, and an empty table stays empty.
    """

    @F.udf("string", useArrow=True)
    def cut(text, starts, counts):
        return text if starts is None else without_words(text, list(zip(starts, counts)))

    keyed = _keyed(documents)
    runs = _repeats(keyed, least_words, least).groupBy(*_TEXT).agg(F.collect_list(F.struct("start_word", "n_words")).alias("runs"))
    text = cut("row.text", F.col("runs.start_word"), F.col("runs.n_words"))
    columns = {name: F.col("row")[name] for name in documents.columns} | {"text": text}
    if "n_chars" in documents.columns:
        kind = documents.schema["n_chars"].dataType
        columns["n_chars"] = F.when(F.col("runs").isNull(), F.col("row.n_chars")).otherwise(F.length(text).cast(kind))
    return keyed.join(runs, list(_TEXT), "left").select(*(column.alias(name) for name, column in columns.items()))
