"""Removal of long passages that an earlier document already has, to the byte.

Every window of WINDOW bytes is assigned to the least hash of the short grams inside it, so
equal windows always have equal hashes. Neighbouring windows with the same hash form a
segment. Hashes found in one document alone cannot repeat and are dropped at once. For the
others, distinct segments meet at their hash. Two that share a window have SIDE equal bytes
around the gram; those that do are merged as Burrows-Wheeler transforms of their suffixes, whose
repeated intervals tell which windows they share. A hash with
more segments than one task should hold has them compared window by window instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from pasalista.llm import bwt
from pasalista.llm.text import raw_text
from pasalista.sources.workspace import materialize

WINDOW = 50
GRAM = 16
SIDE = GRAM + (WINDOW - GRAM) // 2  # a window holds its gram with at least this much on one side
BYTES_AT_ONCE = 2**17  # of texts judged together
MAX_WINDOWS = 64  # of a segment: their flags fit one long
SHARD_STRINGS = 2_000
GROUP_STRINGS = 8_000
NO_ID = -(2**63)

_FACTORS = [np.uint64(f) for f in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93)]


def gram_hashes(raw: bytes) -> np.ndarray:
    """The hash of the GRAM bytes from each place of a text of at least that length."""
    hashes, size = np.frombuffer(raw, np.uint8).astype(np.uint64) + np.uint64(1), 1
    for factor in _FACTORS:  # the hash of a gram from those of its halves
        hashes = hashes[:-size] * factor + (hashes[size:] ^ (hashes[size:] >> np.uint64(31)))
        size *= 2
    hashes ^= hashes >> np.uint64(29)
    return hashes * _FACTORS[0]


def joined(raws: pa.Array) -> Iterator[tuple[slice, bytes, np.ndarray]]:
    """(rows, raw, bounds): a column of texts, many short ones in a row, and where each of them starts and ends."""
    raws = raws.to_pylist()
    ends, at = np.cumsum([0, *map(len, raws)]), 0
    while at < len(raws):
        end = max(at + 1, int(np.searchsorted(ends, ends[at] + BYTES_AT_ONCE, "right")) - 1)
        yield slice(at, end), b"".join(raws[at:end]), ends[at:end + 1] - ends[at]
        at = end


def segments(grams: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first window, end of windows, text) of each segment of joined texts with these gram hashes."""
    least, size, count = grams, 1, WINDOW - GRAM + 1
    if len(grams) < count:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    while size < count:
        step = min(size, count - size)
        least, size = np.minimum(least[:-step], least[step:]), size + step
    parted = np.append(True, least[1:] != least[:-1])
    for edge in (bounds[:-1], bounds[1:] - WINDOW + 1):  # no window of two texts belongs to a segment
        parted[edge[(edge >= 0) & (edge < len(parted))]] = True
    starts = np.flatnonzero(parted)
    ends, text = np.append(starts[1:], len(least)), np.searchsorted(bounds, starts, "right") - 1
    inside = starts + WINDOW <= bounds[text + 1]
    starts, ends, text = starts[inside], ends[inside], text[inside]
    pieces = -(-(ends - starts) // MAX_WINDOWS)
    if pieces.max(initial=0) > 1:
        owner = np.repeat(np.arange(len(starts)), pieces)
        within = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        starts, ends, text = starts[owner] + within * MAX_WINDOWS, ends[owner], text[owner]
        ends = np.minimum(ends, starts + MAX_WINDOWS)
    return least[starts].view(np.int64), starts, ends, text


def segment_names(grams: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of all bytes of each segment, from those of grams that cover it."""
    last = ends + WINDOW - 1 - GRAM
    names = (last - starts).astype(np.uint64)
    for offset in range(0, MAX_WINDOWS + WINDOW - 1, GRAM):
        names = (names ^ grams[np.minimum(starts + offset, last)]) * _FACTORS[1]
        names ^= names >> np.uint64(32)
    return names.view(np.int64)


def segment_sides(grams: np.ndarray, least: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(segment, side): the hashes of the SIDE bytes that end or start with a segment's gram, at
    every place of the gram where they lie inside the segment."""
    places = np.flatnonzero(np.isin(grams, least.view(np.uint64)))
    ends = ends + WINDOW - 1
    first = np.searchsorted(places, starts)
    held = np.searchsorted(places, ends - GRAM, "right") - first
    owner = np.repeat(np.arange(len(starts)), held)
    place = places[np.arange(len(owner)) - np.repeat(np.cumsum(held) - held - first, held)]
    same = grams[place] == least.view(np.uint64)[owner]
    owner, place = owner[same], place[same]
    owners, sides = [], []
    for start in (place, place + GRAM - SIDE):
        inside = (start >= starts[owner]) & (start + SIDE <= ends[owner])
        start = start[inside]
        owners.append(owner[inside])
        # Three grams cover the bytes from the first to the last.
        sides.append((grams[start] * _FACTORS[1] + grams[start + GRAM]) * _FACTORS[2] + grams[start + SIDE - GRAM])
    return np.concatenate(owners), np.concatenate(sides).view(np.int64)


def _in_text(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that also tell apart the texts of a batch."""
    return hashes ^ (text.astype(np.uint64) * _FACTORS[3]).view(np.int64)


def _of_rows(lists: pa.ListArray, rows: slice) -> tuple[np.ndarray, pa.Array]:
    """(text, value) of every entry of the lists of some rows; a null list has none."""
    lists = lists.slice(rows.start, rows.stop - rows.start)
    sizes = lists.value_lengths().fill_null(0).to_numpy()
    return np.repeat(np.arange(len(sizes)), sizes), lists.flatten()


def _segment_hashes(docs: DataFrame) -> DataFrame:
    """(hash, id, row): the segment hashes of every (id, raw, row), each once."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, bounds in joined(batch.column(1)):
                hashes, _, _, text = segments(gram_hashes(raw), bounds)
                once = np.unique(_in_text(hashes, text), return_index=True)[1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[once]), *(batch.column(i).take(pa.array(rows.start + text[once])) for i in (0, 2))],
                    ["hash", "id", "row"])

    return docs.mapInArrow(find, "hash long, id long, row long")


def _names(strings: list[bytes]) -> np.ndarray:
    """The names of whole segments."""
    ends = np.cumsum([0, *map(len, strings)])
    return segment_names(gram_hashes(b"".join(strings)), ends[:-1], ends[1:] - WINDOW + 1)


def _name_segments(docs: DataFrame) -> DataFrame:
    """(hash, name, sides, id, row) of the segments whose hash is in ``wanted``, of (id, raw, wanted, row).
    What one text wants, all do that have it."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, bounds in joined(batch.column(1)):
                grams = gram_hashes(raw)
                hashes, starts, ends, text = segments(grams, bounds)
                at = np.flatnonzero(np.isin(hashes, _of_rows(batch.column(2), rows)[1].to_numpy()))
                names = segment_names(grams, starts[at], ends[at])
                once = np.unique(_in_text(names, text[at]), return_index=True)[1]
                at, names = at[once], names[once]
                owner, sides = segment_sides(grams, hashes[at], starts[at], ends[at])
                order = np.argsort(owner, kind="stable")
                places = np.searchsorted(owner[order], np.arange(len(at) + 1))
                row = pa.array(rows.start + text[at])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[at]), pa.array(names), pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(sides[order])),
                     batch.column(0).take(row), batch.column(3).take(row)], ["hash", "name", "sides", "id", "row"])

    return docs.mapInArrow(cut, "hash long, name long, sides array<long>, id long, row long")


def _cut_segments(docs: DataFrame) -> DataFrame:
    """(hash, segment, id) of the segments whose name is in ``wanted``, of (id, raw, wanted)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, bounds in joined(batch.column(1)):
                grams = gram_hashes(raw)
                hashes, starts, ends, text = segments(grams, bounds)
                owner, wanted = _of_rows(batch.column(2), rows)
                at = np.flatnonzero(np.isin(_in_text(segment_names(grams, starts, ends), text), _in_text(wanted.to_numpy(), owner)))
                texts = [raw[a:b] for a, b in zip(starts[at].tolist(), (ends[at] + WINDOW - 1).tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[at]), pa.array(texts, pa.binary()), batch.column(0).take(pa.array(rows.start + text[at]))],
                    ["hash", "segment", "id"])

    return docs.mapInArrow(cut, "hash long, segment binary, id long")


def earlier_windows(strings: list[bytes], ids: np.ndarray) -> np.ndarray:
    """Per string, a bit for each window that also stands in a string with a smaller id."""
    order = sorted(range(len(strings)), key=strings.__getitem__)
    shards = [bwt.transform([strings[i] for i in order[at::step]], 0)
              for step in [max(1, -(-len(order) // SHARD_STRINGS))] for at in range(step)]
    numbers = [np.array(order[at::len(shards)]) for at in range(len(shards))]
    shards = [bwt.Transform(s.before, number[s.string], s.offset) for s, number in zip(shards, numbers)]
    string, offset, interval = bwt.merge(shards, WINDOW)
    whole = offset + WINDOW <= np.fromiter(map(len, strings), np.int64, len(strings))[string]
    string, offset, interval = string[whole], offset[whole], interval[whole]
    starts = np.flatnonzero(np.diff(interval, prepend=-1))
    first = np.repeat(np.minimum.reduceat(ids[string], starts), np.diff(np.append(starts, len(interval))))
    found, again = np.zeros(len(strings), np.uint64), first < ids[string]
    np.bitwise_or.at(found, string[again], np.uint64(1) << offset[again].astype(np.uint64))
    return found.view(np.int64)


def _repeated_windows(distinct: DataFrame) -> DataFrame:
    """(id, name, windows): the windows that each segment of (hash, segment, id) shares with
    segments of smaller ids."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, strings, ids = np.empty(0, np.int64), [], np.empty(0, np.int64)

        def result(end: int) -> pa.RecordBatch:
            found = earlier_windows(strings[:end], ids[:end])
            return pa.RecordBatch.from_arrays([pa.array(ids[:end]), pa.array(_names(strings[:end])), pa.array(found)], ["id", "name", "windows"])

        for batch in batches:
            hashes = np.concatenate([hashes, batch.column(0).to_numpy()])
            strings += batch.column(1).to_pylist()
            ids = np.concatenate([ids, batch.column(2).to_numpy()])
            end = int(np.searchsorted(hashes, hashes[-1])) if len(hashes) else 0
            if end and len(hashes) >= GROUP_STRINGS:
                yield result(end)
                hashes, strings, ids = hashes[end:], strings[end:], ids[end:]
        if len(hashes):
            yield result(len(hashes))

    grouped = distinct.repartition("hash").sortWithinPartitions("hash")
    return grouped.mapInArrow(compare, "id long, name long, windows long")


def _window_hash(window: bytes) -> int:
    """As a signed long."""
    found = xxh64_intdigest(window)
    return found - 2**64 if found >> 63 else found


def _repeated_single_windows(distinct: DataFrame) -> DataFrame:
    """What ``_repeated_windows`` finds, by the hash of each whole window, however many segments
    share a hash."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            strings = batch.column(1).to_pylist()
            for segment, key, name in zip(strings, batch.column(2).to_pylist(), _names(strings).tolist()):
                windows = [_window_hash(segment[i:i + WINDOW]) for i in range(len(segment) - WINDOW + 1)]
                yield pa.RecordBatch.from_pydict({
                    "window": pa.array(windows, pa.int64()), "id": pa.array([key] * len(windows), pa.int64()),
                    "name": pa.array([name] * len(windows), pa.int64()), "place": pa.array(range(len(windows)), pa.int32())})

    windows = distinct.mapInArrow(cut, "window long, id long, name long, place int")
    earliest = windows.groupBy("window").agg(F.min("id").alias("low"), F.max("id").alias("high")).where("low < high")
    again = windows.join(earliest, "window", "left").withColumn(
        "bit", F.when(F.col("low") < F.col("id"), F.expr("shiftleft(1L, place)")).otherwise(F.lit(0).cast("long")))
    return again.groupBy("id", "name").agg(F.bit_or("bit").alias("windows"))


def covered(raw: bytes, bounds: np.ndarray, wanted: np.ndarray, names: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Which bytes of joined texts lie in windows that earlier documents have.

    ``names`` are those that ``_in_text`` gives the segments which no earlier document has whole, and ``windows``
    tell which of their windows one has.
    """
    grams = gram_hashes(raw)
    hashes, starts, ends, text = segments(grams, bounds)
    at = np.flatnonzero(np.isin(hashes, wanted))
    starts, ends = starts[at], ends[at]
    own, order = _in_text(segment_names(grams, starts, ends), text[at]), np.argsort(names)
    names, windows = np.append(names[order], 0), np.append(windows[order], 0)
    place = np.searchsorted(names[:-1], own)
    first = (names[place] == own) & (place < len(order))
    bits = np.unpackbits(windows[place[first]].astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    segment, offset = np.nonzero(bits)
    single = starts[first][segment] + offset
    edges = np.bincount(np.concatenate([starts[~first], single]), minlength=len(raw) + 1)
    edges -= np.bincount(np.concatenate([ends[~first] + WINDOW - 1, single + WINDOW]), minlength=len(raw) + 1)
    return np.cumsum(edges[:-1]) > 0


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept_sha256) of every row, whose text loses each byte
    that lies in WINDOW bytes which also stand in a document with a smaller id.

    All texts are judged as they came, as UTF-8. ``n_spans`` counts the maximal runs removed,
    ``kept_sha256`` is that of the bytes left. A null text is empty. A null id is below all
    others. Rows that share an id do not count as earlier than each other. Integer ids only.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(docs[id_col].cast("long"), F.lit(NO_ID)).alias("id"), raw_text(docs[text_col]).alias("raw"))
    # Any number of rows may share an id, so what belongs to a row is kept by its text's hash too.
    row, hashed = ["id", "row"], F.xxhash64("raw").alias("row")
    same = Window.partitionBy("hash")
    shared = _segment_hashes(texts.select("id", "raw", hashed)).withColumns({"low": F.min("id").over(same), "high": F.max("id").over(same)}).where("low < high")
    wanted = materialize(shared.groupBy(*row).agg(F.collect_set("hash").alias("wanted")), spark)
    texts = texts.select("id", "raw", hashed)
    with_wanted = lambda names: texts.join(names, row).select("id", "raw", "wanted", "row")
    # The rows with the first id of each segment.
    named = materialize(_name_segments(with_wanted(wanted)).withColumn(
        "low", F.min("id").over(Window.partitionBy("hash", "name"))).where("id = low").drop("low"), spark)
    # A segment that shares no side with another one shares no window either, so it has nothing earlier.
    sides = named.select("name", F.explode("sides").alias("side"))
    common = sides.groupBy("side").agg(F.min("name").alias("one"), F.max("name").alias("other")).where("one < other")
    alike = sides.join(common, "side", "left_semi").select("name").distinct()
    several = materialize(named.drop("sides").join(alike, "name", "left_semi"), spark)
    sizes = several.groupBy("hash", "name").agg(F.lit(1)).groupBy("hash").agg(F.count("*").alias("segments"))
    compared = several.groupBy(*row).agg(F.collect_set("name").alias("wanted"))
    distinct = _cut_segments(with_wanted(compared)).groupBy("hash", "segment").agg(F.min("id").alias("id"))
    large = sizes.where(F.col("segments") > GROUP_STRINGS).select("hash")
    distinct = materialize(distinct, spark)
    found = _repeated_windows(distinct.join(large, "hash", "left_anti")).union(
        _repeated_single_windows(distinct.join(large, "hash", "left_semi")).select("id", "name", "windows"))
    first = named.join(found, ["id", "name"], "left").select(*row, "name", F.coalesce("windows", F.lit(0).cast("long")).alias("windows"))
    first = materialize(first.groupBy(*row).agg(F.collect_set(F.struct("name", "windows")).alias("first")), spark)

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, raw, bounds in joined(batch.column(1)):
                owner, first = _of_rows(batch.column(3), rows)
                names, windows = (column.to_numpy() for column in first.flatten())
                gone = covered(raw, bounds, _of_rows(batch.column(2), rows)[1].to_numpy(), _in_text(names, owner), windows)
                begun = gone & ~np.append(False, gone[:-1])[:len(gone)]
                starts = bounds[:-1][np.diff(bounds) > 0]
                begun[starts] = gone[starts]
                removed, spans = (np.append(0, np.cumsum(flags))[bounds] for flags in (gone, begun))
                kept, ends = np.frombuffer(raw, np.uint8)[~gone].tobytes(), (bounds - removed).tolist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(rows.start, rows.stop - rows.start), *(pa.array(np.diff(c)) for c in (bounds, removed, spans)),
                     pa.array([hashlib.sha256(kept[a:b]).hexdigest() for a, b in zip(ends, ends[1:])], pa.string())],
                    ["id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    whole = texts.join(wanted, row, "left").join(first, row, "left").select("id", "raw", "wanted", "first")
    stripped = whole.mapInArrow(strip, "id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")
    return stripped.select(F.nullif("id", F.lit(NO_ID)).alias(id_col), "n_bytes", "n_removed", "n_spans", "kept_sha256")
