"""Benchmark decontamination with spaced seeds.

A spaced seed hashes only some words of a short window, at fixed positions, so a copied
passage is still found after single words were replaced. Hits between documents and
benchmark items are then verified on the words around them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pasalista.llm.text import LETTERS_AND_DIGITS, WordNumbers, raw_texts
from pasalista.sources.workspace import materialize

#: Positions that count are 1. Whichever words of a window may differ, one of the seeds misses them all.
SEEDS = ("1111111", "110101101", "1011001101", "1101000111", "1110010101", "1111101")
SHORT_SEEDS = ("1111", "11011")  # for items of fewer words than a window
WINDOW = 13
WHOLE_WORDS = 6  # items of up to so many words match only word for word, by a seed of their length
WHOLE_SEEDS = tuple("1" * n for n in range(1, WHOLE_WORDS + 1))
SAME_SHARE = 0.8
FILTER_BITS = 27
KNOWN_WORDS = 500_000

_SEED_POSITIONS = {seed: np.flatnonzero(np.frombuffer(seed.encode(), np.uint8) == ord("1"))
                   for seed in SEEDS + SHORT_SEEDS + WHOLE_SEEDS}
_FACTORS = np.array([pow(0x9E3779B97F4A7C15, i + 1, 2**64) for i in range(max(map(len, _SEED_POSITIONS.values())))], np.uint64)
_MARGIN = WINDOW - min(map(len, SEEDS + SHORT_SEEDS))
_AROUND = 2 * _MARGIN + min(map(len, SEEDS + SHORT_SEEDS))


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def seeds_of_item(n_words: int) -> tuple[str, ...]:
    return SEEDS if n_words >= WINDOW else SHORT_SEEDS if n_words > WHOLE_WORDS else WHOLE_SEEDS[n_words - 1:n_words]


def seed_hashes(words: np.ndarray, seeds: tuple[str, ...]) -> Iterator[tuple[str, np.ndarray]]:
    """Each seed with its hash at each place where it fits into the word hashes."""
    by_rank = words * _FACTORS[:, None]  # a word counts differently at each place of a seed
    for number, (seed, positions) in enumerate(_SEED_POSITIONS.items()):
        if seed not in seeds:
            continue
        places = max(0, len(words) - len(seed) + 1)
        found = np.full(places, number + 1, np.uint64)
        for scaled, position in zip(by_rank, positions):
            found += scaled[position:position + places]
        yield seed, _mixed(found)


def seed_rows(texts: DataFrame, allowed: np.ndarray | None = None, seeds: tuple[str, ...] | None = None) -> DataFrame:
    """(key, seed, place, before, around): the seed hashes of (key, raw) rows.

    ``around`` has the hashes of the WINDOW words or so on both sides of the place, zero
    beyond the ends of the text. ``allowed`` is a bit table of hashes; others are left out.
    Without ``seeds``, each text has those of an item of its length.
    """
    table = texts.sparkSession.sparkContext.broadcast(allowed) if allowed is not None else None

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordNumbers()
        for batch in batches:
            keys, hashes, places, arounds = [], [], [], []
            for row, raw in enumerate(batch.column(1)):
                if len(known) > KNOWN_WORDS:
                    known = WordNumbers()
                numbers = known.of(raw.as_py().translate(LETTERS_AND_DIGITS).split())
                words = np.asarray(known.hashes)[numbers]
                padded = np.concatenate([np.zeros(_MARGIN, np.uint64), words, np.zeros(_AROUND, np.uint64)])
                wanted = seeds_of_item(len(words)) if seeds is None else seeds
                for seed, found in seed_hashes(words, wanted):
                    at = np.arange(len(found)) if table is None else np.flatnonzero(_is_set(table.value, found))
                    if seed in WHOLE_SEEDS and seed not in SHORT_SEEDS:  # the first place says it all
                        at = at[np.unique(found[at], return_index=True)[1]]
                    if len(at):
                        keys.append(np.full(len(at), row))
                        hashes.append(found[at])
                        places.append(at)
                        arounds.append(padded[at[:, None] + np.arange(_AROUND)])
            if keys:
                around = pa.array(np.concatenate(arounds).reshape(-1).view(np.int64))
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(np.concatenate(keys))),
                    pa.array(np.concatenate(hashes).view(np.int64)), pa.array(np.concatenate(places)),
                    pa.ListArray.from_arrays(pa.array(np.arange(0, len(around) + 1, _AROUND), pa.int32()), around),
                ], ["key", "seed", "place", "around"])

    kind = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(find, f"key {kind}, seed long, place long, around array<long>")


def _is_set(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - FILTER_BITS)
    return (table[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1) == 1


def bit_table(seeds: DataFrame) -> np.ndarray:
    """A bit for the top FILTER_BITS bits of each seed hash: 16 MB, however many there are."""
    at = F.shiftrightunsigned("seed", 64 - FILTER_BITS)
    words = seeds.groupBy(F.shiftright(at, 6).alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(seed, {64 - FILTER_BITS}) & 63 as int))")).alias("bits"))
    found = words.toArrow()
    table = np.zeros(2 ** (FILTER_BITS - 6), np.int64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    return table.view(np.uint64)


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """(id, item, same_words): documents that hold a passage of a benchmark item.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower case. A passage
    counts when, of WINDOW words in a row, at least SAME_SHARE stand at the same places in
    document and item; of shorter items, all words are the window. ``same_words`` is the most
    equal words in one window. Items of up to WHOLE_WORDS words must stand in the document word
    for word. Items or documents without a word match nothing, as do null texts. One row for each
    pair of ids; rows that share an id count as one document, and null ids as one id. Texts are
    read whole, however long; an empty table on either side gives no rows.
    """
    items = materialize(seed_rows(raw_texts(benchmark, item_id_col, item_text_col)), docs.sparkSession)
    words = F.least(F.size(F.array_remove("around", F.lit(0).cast("long"))), F.lit(WINDOW)).alias("words")
    seeds = tuple({seed for row in items.select(words).distinct().collect() for seed in seeds_of_item(row.words)})
    hits = seed_rows(raw_texts(docs, id_col, text_col), bit_table(items), seeds)
    tests = items.select("seed", F.col("key").alias("item"), F.col("around").alias("expected"))
    kinds = [f"`{name}` {frame.schema['key'].dataType.simpleString()}" for name, frame in (("key", hits), ("item", items))]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            found, expected = (batch.column(i).flatten().to_numpy().reshape(-1, _AROUND) for i in (2, 3))
            same = np.cumsum(np.pad((found == expected) & (expected != 0), ((0, 0), (1, 0))), axis=1)
            there = np.cumsum(np.pad(expected != 0, ((0, 0), (1, 0))), axis=1)
            same, there = (x[:, WINDOW:] - x[:, :-WINDOW] for x in (same, there))
            # Near an item's end a window holds fewer words, which counts only if it has all of them.
            length = np.minimum(there.max(1, keepdims=True), WINDOW)
            most = np.where((there == length) & (same >= SAME_SHARE * length), same, 0).max(1)
            good = pa.array(most > 0)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(most)], ["key", "item", "same_words"]).filter(good)

    pairs = hits.join(tests, "seed").select("key", "item", "around", "expected")
    return pairs.mapInArrow(verify, f"{', '.join(kinds)}, same_words long").groupBy("key", "item").agg(
        F.max("same_words").alias("same_words")).withColumnsRenamed({"key": id_col, "item": item_id_col})
