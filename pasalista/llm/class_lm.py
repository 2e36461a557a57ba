"""A class-based bigram language model in the manner of Brown, trained on the corpus it scores.

The probability of a word is that of its class after the class of the word before, times that
of the word within its class. Every word seen in training has a class of its own choice, which exchange
clustering finds: a first clustering of the most frequent words and of endings gives all words a
class to start from, then all words move in parallel to the class that suits their neighbours
best. A word never seen gets the class that most words with its ending have. A rare word counts as
a neighbour with the class that most rare words have whose hashes start with the same bits.

Texts are turned into word numbers once. From these, each word's neighbours are gathered once and kept
beside it: common words by name, rare ones by the first bits of their hashes. A round then reads what
stands next to each word and moves the word where it is; all that leaves a task is the class of each
name and how often classes follow each other.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pasalista.llm import exchange
from pasalista.llm.text import WordNumbers, raw_texts
from pasalista.sources.workspace import materialize

END = b"\n"  # no word holds white space
OWN_SLOT_SHARE = 2**-10  # words at least this frequent start from a class of their own choice: 1,024 at most
ENDINGS = 1024
DEALT = 8
LEAST_GAIN = 1e-3  # of the likelihood, for another round
COMMON_SHARE = 2**-20  # words at least this frequent are held by every task: a million at most
ADDED = 0.1
KNOWN_WORDS = 400_000
PAIRS_AT_ONCE = 2**22
RARE_BITS = 20  # of the hash of a rare word, which tell its class as a neighbour
PLACE_BITS = 9  # two places for each of up to 256 classes
NO_RARE = np.full(1 << RARE_BITS, -1, np.int16)


def in_training(id_col: str | Column) -> Column:
    """True for nine in ten ids, by the checksum of their digits; a null id is held out."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit("")).cast("binary")) % 10 != 0


def tokens_of(raw: bytes) -> list[bytes]:
    """The words of a text, runs without ASCII white space with A-Z in lower case, and the end."""
    return [*raw.lower().split(), END]


def ending(word: bytes) -> int:
    """A number for the last three bytes of a word, full stops and commas aside."""
    end = word.rstrip(b".,")[-3:]
    return (int.from_bytes(end, "big") * 2654435761 >> 7) % ENDINGS


def look_up(hashes: np.ndarray, endings: np.ndarray, common: tuple[np.ndarray, np.ndarray, np.ndarray],
            of_ending: np.ndarray, of_rare: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Count and class of words, as ``Words`` describes them."""
    known, counts, classes = common
    at = np.searchsorted(known[:-1], hashes)
    found, rare = known[at] == hashes, of_rare[hashes >> np.uint64(64 - RARE_BITS)]
    of = np.where(endings < 0, 0, np.where(found, classes[at], np.where(rare < 0, of_ending[endings], rare)))
    return np.where(found, counts[at], 0).astype(np.int64), of.astype(np.int64)


class Words(WordNumbers):
    """Numbers words, the end being 0, and keeps the ending of each, -1 for the end.

    ``common`` has the sorted hashes of common words, with their counts and classes, ``of_ending``
    the class of each ending and ``of_rare`` that of the first bits of a hash, or -1. With these,
    it keeps the count and class of each word too; words that are not common count 0 and have the
    class of their first bits, or else of their ending.
    """

    def __init__(self, common: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None,
                 of_ending: np.ndarray | None = None, of_rare: np.ndarray | None = None):
        super().__init__()
        self.endings, self.count_of, self.class_of = array("q"), array("q"), array("q")
        self.common, self.of_ending, self.of_rare = common, of_ending, of_rare
        self.read(b"")

    def __missing__(self, word: bytes) -> int:
        self.endings.append(-1 if word == END else ending(word))
        return super().__missing__(word)

    def read(self, raw: bytes) -> np.ndarray:
        """The numbers of a text's tokens."""
        numbers, old = self.of(tokens_of(raw)), len(self.count_of)
        if self.common is not None and len(self) > old:
            counts, classes = look_up(np.array(self.hashes[old:], np.uint64), np.array(self.endings[old:]),
                                      self.common, self.of_ending, self.of_rare)
            self.count_of.frombytes(counts.tobytes())
            self.class_of.frombytes(classes.tobytes())
        return numbers


def number_words(texts: DataFrame) -> DataFrame:
    """(hashes, endings, numbers): the tokens of (key, raw), some million to a row, as numbers of
    words whose hashes and endings stand beside them. Every text ends in a 0, the end."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, waiting, held = Words(), [], 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([np.array(words.hashes, np.uint64).view(np.int64)]), pa.array([np.array(words.endings, np.int32)]),
                 pa.array([np.concatenate(waiting).astype(np.int32).tobytes()], pa.binary())], ["hashes", "endings", "numbers"])

        for batch in batches:
            for raw in batch.column(1):
                waiting.append(words.read(raw.as_py()))
                held += len(waiting[-1])
                if held > PAIRS_AT_ONCE or len(words) > KNOWN_WORDS:
                    yield row()
                    waiting, held = [], 0
                    words = Words() if len(words) > KNOWN_WORDS else words
        if waiting:
            yield row()

    return texts.mapInArrow(read, "hashes array<long>, endings array<int>, numbers binary")


def _read_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(hashes, endings, before, word) of each row of ``number_words``, with the numbers of neighbours."""
    for batch in batches:
        for hashes, endings, numbers in zip(*batch.columns):
            word = np.frombuffer(numbers.as_py(), np.int32).astype(np.int64)
            yield hashes.values.to_numpy(), endings.values.to_numpy(), np.append(0, word[:-1]), word


def count_words(texts: DataFrame) -> DataFrame:
    """(word, ending, count) of every word of ``number_words``, by their 64-bit hashes."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, endings, _, numbers in _read_numbers(batches):
            counts = np.bincount(numbers)
            found = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes[found]), pa.array(endings[found]), pa.array(counts[found])], ["word", "ending", "count"])

    return texts.mapInArrow(count, "word long, ending int, count long").groupBy("word", "ending").agg(F.sum("count").alias("count"))


def _sorted_words(words: DataFrame, value: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, counts and values of words in the order that ``Words`` wants. The last entry, which
    matches no word but one without a count, keeps the arrays from being empty."""
    found = words.select("word", "count", value).toArrow()
    hashes = np.append(found["word"].to_numpy().view(np.uint64), np.uint64(2**64 - 1))
    order = np.argsort(hashes, kind="stable")
    return hashes[order], *(np.append(found[name].to_numpy(), 0)[order] for name in ("count", value))


def first_classes(texts: DataFrame, counts: DataFrame, total: int, classes: int) -> DataFrame:
    """(word, ending, count, class): ``counts`` with a class for each word to start from, which the
    most frequent words choose one by one and the others by their endings. One in DEALT of those
    gets any class instead: words that start as one class would all move as one."""
    spark = texts.sparkSession
    own = counts.where((F.col("count") >= total * OWN_SLOT_SHARE) & (F.col("ending") >= 0)).orderBy("word").collect()
    slots = spark.createDataFrame([(row.word, row["count"], i + 1) for i, row in enumerate(own)], "word long, count long, own int")
    size = 1 + len(own) + ENDINGS
    known = spark.sparkContext.broadcast((_sorted_words(slots, "own"), 1 + len(own) + np.arange(ENDINGS), NO_RARE))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, endings, before, word in _read_numbers(batches):
            of = look_up(hashes.view(np.uint64), endings, *known.value)[1]
            found, times = np.unique(of[before] * size + of[word], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(times)], ["cell", "count"])

    found = texts.mapInArrow(count, "cell long, count long").groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    table = np.zeros(size * size)
    table[found["cell"].to_numpy()] = found["count"].to_numpy()
    of = spark.createDataFrame(list(enumerate(exchange.cluster(table.reshape(size, size), classes).tolist())), "slot int, class int")
    slot = F.when(F.col("ending") < 0, 0).otherwise(F.coalesce("own", 1 + len(own) + F.col("ending")))
    placed = counts.join(F.broadcast(slots.drop("count")), "word", "left").withColumn("slot", slot)
    dealt = (F.col("slot") > len(own)) & (F.pmod(F.xxhash64("word"), F.lit(DEALT)) == 0)
    any_class = (1 + F.pmod(F.xxhash64("word", F.lit(1)), F.lit(classes - 1))).cast("int")
    return placed.join(F.broadcast(of), "slot").select(
        "word", "ending", "count", F.when(dealt, any_class).otherwise(F.col("class")).alias("class"))


@dataclass(frozen=True)
class KnownClasses:
    """What ``Words`` takes: count and class of common words, the class of each ending and those of
    rare words by their first bits. And how many words and distinct words each class has."""

    common: tuple[np.ndarray, np.ndarray, np.ndarray]
    of_ending: np.ndarray
    of_rare: np.ndarray
    sizes: np.ndarray
    kinds: np.ndarray


def _is_common(total: int) -> Column:
    return F.col("count") >= total * COMMON_SHARE


def known_classes(words: DataFrame, total: int, classes: int) -> KnownClasses:
    sizes, kinds, by_ending = np.zeros(classes), np.zeros(classes), np.zeros((ENDINGS, classes))
    by_ending[:, -1] = 0.5  # the class of endings never seen
    for row in words.groupBy("ending", "class").agg(F.sum("count").alias("words"), F.count("*").alias("distinct")).collect():
        sizes[row["class"]] += row.words
        kinds[row["class"]] += row["distinct"]
        if row.ending >= 0:
            by_ending[row.ending, row["class"]] += row["distinct"]
    bits = F.shiftrightunsigned("word", 64 - RARE_BITS).alias("bits")
    rare = _main_classes(words.where(~_is_common(total) & (F.col("ending") >= 0)).select(bits, "class", "count"), "bits")
    of_rare = np.full(1 << RARE_BITS, -1, np.int16)
    of_rare[rare["bits"].to_numpy()] = rare["class"].to_numpy()
    return KnownClasses(_sorted_words(words.where(_is_common(total)), "class"), by_ending.argmax(1), of_rare, sizes, kinds)


def _main_classes(words: DataFrame, name: str) -> pa.Table:
    """The class that most of the words with each name have."""
    return words.repartition(name).groupBy(name, "class").agg(F.sum("count").alias("count")).groupBy(name).agg(
        F.max_by("class", F.struct("count", "class")).alias("class")).toArrow()


def word_names(counts: DataFrame, total: int) -> KnownClasses:
    """Names for words as neighbours, in place of classes: 0 for the end, then one for each common
    word, then one for all rare words with the same first bits."""
    hashes, times, _ = _sorted_words(counts.where(_is_common(total)), "ending")
    first_rare = len(hashes)
    names = np.arange(first_rare + (1 << RARE_BITS), dtype=np.int32)
    return KnownClasses((hashes, times, names[1:first_rare + 1]), names[:ENDINGS], names[first_rare:], names, names)


@contextmanager
def lent(spark: SparkSession, value) -> Iterator[Broadcast]:
    """``value`` for every task, until the jobs inside are done; then its copies on disk go too."""
    shared = spark.sparkContext.broadcast(value)
    try:
        yield shared
    finally:
        shared.destroy()


def place_bits(classes: int) -> int:
    """The bits that hold two places for each class, or for each name."""
    return max(PLACE_BITS, (2 * classes - 1).bit_length())


def _packed(owner: np.ndarray, near: np.ndarray, words: int) -> pa.Array:
    """The numbers of each word as bytes, which Spark moves as a whole; ``owner`` is sorted."""
    ends = np.append(0, np.cumsum(np.bincount(owner, minlength=words))) * 8
    return pa.Array.from_buffers(pa.binary(), words, [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(near.astype(np.int64))])


def _unpacked(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """How many numbers each word has, and the numbers."""
    ends = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
    numbers = np.frombuffer(column.buffers()[2], np.uint8)[ends[0]:ends[-1]].view(np.int64) if ends[-1] > ends[0] else np.empty(0, np.int64)
    return np.diff(ends) // 8, numbers


def neighbour_classes(texts: DataFrame, words: DataFrame, known: KnownClasses, packed: bool = False) -> DataFrame:
    """(word, ending, count, class, near): ``words`` with how often each class stands next to each.

    ``near`` has a number for each place: its count, and in the lowest ``place_bits`` bits the place, a
    class before the word, or as many more as there are classes than a class after it. Tasks sum
    their own texts first, and what they found about a word is added up row by row. The rows of
    ``words`` move along with that, so the lists move once. ``packed`` leaves each list as bytes.
    """
    classes, bits = len(known.sizes), place_bits(len(known.sizes))
    model = texts.sparkSession.sparkContext.broadcast((known.common, known.of_ending, known.of_rare))
    kind, names = "word long, ending int, count long, class int, near ", ["word", "ending", "count", "class", "near"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes, endings, before, word in _read_numbers(batches):
            of = look_up(hashes.view(np.uint64), endings, *model.value)[1]
            cells = np.concatenate([word << bits | of[before], before << bits | classes + of[word]])
            found, times = np.unique(cells, return_counts=True)
            near = _packed(found >> bits, times << bits | found & ((1 << bits) - 1), len(hashes))
            none = np.zeros(len(hashes), np.int64)
            rows = pa.RecordBatch.from_arrays(
                [pa.array(hashes), pa.array(none, pa.int32()), pa.array(none), pa.array(none, pa.int32()), near], names)
            yield rows.filter(pa.array(_unpacked(near)[0] > 0))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None  # all about the last word, which may go on

        def rows(words: list[np.ndarray], owner: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
            lists = _packed(owner, near, len(words[0]))
            if not packed:
                lists = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(_unpacked(lists)[0])), pa.int32()), pa.array(near))
            return pa.RecordBatch.from_arrays(
                [pa.array(column, of) for column, of in zip(words, (pa.int64(), pa.int32(), pa.int64(), pa.int32()))] + [lists], names)

        for batch in batches:
            if not batch.num_rows:
                continue
            columns = [column.to_numpy() for column in batch.columns[:4]]
            sizes, near = _unpacked(batch.column(4))
            if rest is not None:
                columns = [np.append(old, new) for old, new in zip(rest[0], columns)]
                sizes, near = np.append(len(rest[1]), sizes), np.append(rest[1], near)
            is_new = np.append(True, columns[0][1:] != columns[0][:-1])
            starts = np.flatnonzero(is_new)
            cells = np.repeat(np.cumsum(is_new) - 1, sizes) << bits | near & ((1 << bits) - 1)
            order = np.argsort(cells, kind="stable")
            cells, times = cells[order], (near >> bits)[order]
            firsts = np.flatnonzero(np.append(True, cells[1:] != cells[:-1])[:len(cells)])
            times = np.add.reduceat(times, firsts) if len(firsts) else times
            owner, near = cells[firsts] >> bits, times << bits | cells[firsts] & ((1 << bits) - 1)
            words = [columns[0][starts], *(np.add.reduceat(column, starts) for column in columns[1:])]
            end = int(np.searchsorted(owner, len(starts) - 1))
            if len(starts) > 1:
                yield rows([column[:-1] for column in words], owner[:end], near[:end])
            rest = [column[-1:] for column in words], near[end:]
        if rest is not None:
            yield rows(rest[0], np.zeros(len(rest[1]), np.int64), rest[1])

    found = texts.mapInArrow(count, kind + "binary").unionByName(
        words.select("word", "ending", "count", "class", F.lit(b"").alias("near")))
    return found.repartition("word").sortWithinPartitions("word").mapInArrow(add, kind + ("binary" if packed else "array<long>"))


@dataclass(frozen=True)
class Move:
    """Puts each word in the class that its neighbours make likeliest: the classes of all names, and
    how often each class comes before each other one."""

    of_name: np.ndarray
    table: np.ndarray

    def gains(self) -> np.ndarray:
        """What each place next to a word adds to the likelihood of each class."""
        likely = np.log2(self.table + ADDED)
        gains = np.concatenate([likely - np.log2(self.table.sum(0) + ADDED), likely.T - np.log2(self.table.sum(1) + ADDED)])
        return gains[:, 1:]  # without the end's own class


def _mover(move: Move | None):
    """A function from a batch of named neighbours to the class of each word; without ``move``,
    words stay in the classes they have."""
    if move is None:
        return lambda batch: batch.column(3).to_numpy()
    classes, bits, gains = len(move.table), place_bits(len(move.of_name)), move.gains()
    of_name = move.of_name.astype(np.int64)
    place = np.append(of_name, classes + of_name)

    def classes_of(batch: pa.RecordBatch) -> np.ndarray:
        sizes, near = _unpacked(batch.column(4))
        cells = np.repeat(np.arange(batch.num_rows) * 2 * classes, sizes) + place[near & ((1 << bits) - 1)]
        table = np.bincount(cells, near >> bits, batch.num_rows * 2 * classes).reshape(-1, 2 * classes)
        return np.where(batch.column(1).to_numpy() < 0, 0, 1 + (table @ gains).argmax(1))

    return classes_of


def move_words(near: DataFrame, move: Broadcast) -> DataFrame:
    """(word, ending, count, class) of every word of ``near``, packed lists of named neighbours."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classes_of = _mover(move.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.array(classes_of(batch), pa.int32())], ["word", "ending", "count", "class"])

    return near.mapInArrow(rows, "word long, ending int, count long, class int")


def name_classes(words: DataFrame, names: Broadcast) -> np.ndarray:
    """The class of every name: that of the common word, or that of most of its rare words."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            name = look_up(batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy(), *names.value)[1]
            yield pa.RecordBatch.from_arrays([pa.array(name), *batch.columns[2:]], ["name", "count", "class"])

    found = _main_classes(words.mapInArrow(rows, "name long, count long, class int"), "name")
    of_name = np.zeros(len(names.value[0][0]) + (1 << RARE_BITS), np.uint8)
    of_name[found["name"].to_numpy()] = found["class"].to_numpy()
    return of_name


def class_pairs(near: DataFrame, move: Broadcast, names: Broadcast, classes: int) -> np.ndarray:
    """How often each class comes before each other one, when ``move`` has put the words in theirs
    and ``names`` has the class of each name."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        of_name, total = names.value.astype(np.int64), np.zeros(classes * classes)
        classes_of, bits = _mover(move.value), place_bits(len(of_name))
        for batch in batches:
            sizes, cells = _unpacked(batch.column(4))
            place, second = cells & ((1 << bits) - 1), np.repeat(classes_of(batch), sizes)
            before = place < len(of_name)
            total += np.bincount(of_name[place[before]] * classes + second[before], cells[before] >> bits, len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found].astype(np.int64))], ["cell", "count"])

    found = near.mapInArrow(count, "cell long, count long").groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    table = np.zeros(classes * classes)
    table[found["cell"].to_numpy()] = found["count"].to_numpy()
    return table.reshape(classes, classes)


def cluster_words(texts: DataFrame, counts: DataFrame, total: int, classes: int) -> tuple[DataFrame, np.ndarray, KnownClasses]:
    """(word, ending, count, class) of every word, how often each class follows each other one, and
    what every task is to know of the classes.

    All words move at once, so a round may make things worse; then the one before it holds. Rounds
    go on as long as they gain.
    """
    spark = texts.sparkSession
    names = word_names(counts, total)
    near = materialize(neighbour_classes(texts, first_classes(texts, counts, total, classes), names, packed=True), spark)
    best, move, gains = None, None, True
    with lent(spark, (names.common, names.of_ending, names.of_rare)) as named:
        while gains:
            with lent(spark, move) as moved:
                of_name = name_classes(move_words(near, moved), named)
                with lent(spark, of_name) as placed:
                    table = class_pairs(near, moved, placed, classes)
            fit = exchange.class_fit(table)
            gains = best is None or fit - best[0] > LEAST_GAIN * abs(best[0])
            if best is None or fit > best[0]:
                best = fit, move, table
            move = Move(of_name, table)
    with lent(spark, best[1]) as moved:
        words = materialize(move_words(near, moved), spark)
    return words, best[2], known_classes(words, total, classes)


def score_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", classes: int = 64) -> DataFrame:
    """(id, held_out, n_tokens, n_known, train_tokens, base_score, score, perplexity) of every row.

    The model learns from the rows that ``in_training`` picks and scores all. ``score`` is the
    log10 probability of a text with its end, ``base_score`` that of a unigram model with the
    same counts, ``n_known`` the tokens seen in training. A null or empty text is an end alone.
    Repeated rows are all scored. Counts and classes of frequent words go to every task; those
    of the others are joined, so the vocabulary may be of any size. At most 256 classes.
    """
    spark = docs.sparkSession
    texts = raw_texts(docs, id_col, text_col)
    training = materialize(number_words(texts.where(in_training("key"))), spark)
    counts = materialize(count_words(training), spark)
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    words, table, known = cluster_words(training, counts, total, classes)
    after = table + ADDED
    step = np.log10(after / after.sum(1, keepdims=True)) - np.log10(known.sizes + ADDED * (known.kinds + 1))
    model = spark.sparkContext.broadcast((known.common, known.of_ending, known.of_rare))
    read = materialize(_read_rows(texts, model).withColumn("row", F.monotonically_increasing_id()), spark)
    rare = read.select("row", F.explode(F.arrays_zip("rare", "at")).alias("rare")).select("row", "rare.*").join(
        words.withColumnRenamed("word", "rare"), "rare").groupBy("row").agg(
        F.sum(F.log10(F.col("count") + ADDED)).alias("rare_log"), F.count("*").alias("rare_known"),
        F.collect_list(F.struct("at", "class")).alias("found"))
    scored = _class_logs(read.join(rare, "row", "left").select(
        "key", "classes", F.coalesce("found", F.array().cast("array<struct<at:int,class:int>>")).alias("found"),
        (F.col("common_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        (F.col("common_log") + F.coalesce("rare_log", F.lit(0.0))
         + (F.size("rare") - F.coalesce("rare_known", F.lit(0))) * float(np.log10(ADDED))).alias("words"),
        read["at"], "guesses"), step)
    score = F.col("class_log") + F.col("words")
    return scored.select(
        F.col("key").alias(id_col), (~in_training("key")).alias("held_out"), "n_tokens", "n_known",
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("words") - F.col("n_tokens") * float(np.log10(total + ADDED * (distinct + 1)))).alias("base_score"),
        score.alias("score"), F.pow(F.lit(10.0), -score / F.col("n_tokens")).alias("perplexity"))


def _read_rows(texts: DataFrame, model) -> DataFrame:
    """Per text the class of each token as a neighbour, a byte each, what common words add, and the
    other words with their places and the classes of their endings."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Words(*model.value)
        for batch in batches:
            rows, rare, places, guesses = [], [np.empty(0, np.int64)], [np.empty(0, np.int32)], []
            for raw in batch.column(1):
                if len(words) > KNOWN_WORDS:
                    words = Words(*model.value)
                numbers = words.read(raw.as_py())
                known = np.asarray(words.count_of)[numbers]
                common = known > 0
                rows.append((np.asarray(words.class_of)[numbers].astype(np.uint8).tobytes(), int(common.sum()),
                             float(np.log10(known[common] + ADDED).sum())))
                places.append(np.flatnonzero(~common).astype(np.int32))
                rare.append(np.asarray(words.hashes)[numbers[places[-1]]].view(np.int64))
                endings = np.asarray(words.endings)[numbers[places[-1]]]
                guesses.append(np.where(endings < 0, 0, words.of_ending[endings]).astype(np.uint8).tobytes())
            classes, common_known, common_log = zip(*rows) if rows else ([], [], [])
            ends = pa.array(np.cumsum([len(found) for found in rare]), pa.int32())
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array(classes, pa.binary()), pa.array(common_known, pa.int64()), pa.array(common_log, pa.float64()),
                *(pa.ListArray.from_arrays(ends, pa.array(np.concatenate(column))) for column in (rare, places)),
                pa.array(guesses, pa.binary()),
            ], ["key", "classes", "common_known", "common_log", "rare", "at", "guesses"])

    kind = texts.schema["key"].dataType.simpleString()
    return texts.mapInArrow(read, f"key {kind}, classes binary, common_known long, common_log double, rare array<long>, at array<int>, guesses binary")


def _class_logs(rows: DataFrame, step: np.ndarray) -> DataFrame:
    """(key, n_tokens, n_known, words, class_log): the logarithms of all steps from class to class.
    Where a rare word itself is judged, its class is that in ``found``, or that of its ending."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, logs, found = [], [], batch.column(2)
            at, of = (column.to_numpy() for column in found.flatten().flatten())
            ends = np.cumsum([0, *found.value_lengths().to_pylist()])
            for raw, start, end, places, guesses in zip(batch.column(1), ends[:-1], ends[1:], batch.column(5), batch.column(6)):
                before = np.frombuffer(b"\0" + raw.as_py(), np.uint8)
                classes = before[1:].copy()
                classes[places.values.to_numpy()] = np.frombuffer(guesses.as_py(), np.uint8)
                classes[at[start:end]] = of[start:end]
                sizes.append(len(classes))
                logs.append(float(step[before[:-1], classes].sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), *batch.columns[3:5], pa.array(logs, pa.float64())],
                ["key", "n_tokens", "n_known", "words", "class_log"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.mapInArrow(walk, f"key {kind}, n_tokens long, n_known long, words double, class_log double")
