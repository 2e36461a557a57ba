"""Token-id files: a corpus as flat unsigned integers that training code maps into memory.

``write_token_files`` leaves, per range of document ids, three files in one folder:

* ``*.ids``: the token ids of all its documents, unsigned 16-bit where the vocabulary
  fits and 32-bit otherwise, little-endian, without any header;
* ``*.offsets``: signed 64-bit start of each document in the whole corpus, then the end;
* ``*.docs``: signed 64-bit document ids (``NULL_ID`` for a null id).

The files follow each other in ascending order of document id, unless told otherwise. Tasks write their own
files first; the start of each file in the corpus is the sum of the sizes before it,
which only takes one small row per file on the driver.
"""

from __future__ import annotations

import os
import string
import unicodedata
import uuid
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pasalista.sources.workspace import materialize

NULL_ID = -(2**63)
MAX_CACHED_WORDS = 600_000
TEXTS_AT_ONCE = 100

_PARTS = "part int, name string, n_docs long, n_tokens long"


@dataclass(frozen=True)
class TokenFiles:
    """A written corpus. ``parts`` holds (name, first token, documents, tokens) per file group."""

    folder: str
    dtype: str
    parts: tuple[tuple[str, int, int, int], ...]


def _without_rewriting(tokenizer):
    """A tokenizer for words of a-z that only splits at white space, if this one leaves such words as they are."""
    from tokenizers import Tokenizer, pre_tokenizers

    words = [string.ascii_lowercase, "s"]
    text, normalizer, splitter = " ".join(words), tokenizer.normalizer, tokenizer.pre_tokenizer
    if (normalizer and normalizer.normalize_str(text) != text) or not splitter or [
            word for word, _ in splitter.pre_tokenize_str(text)] != words or any(
            token.content.isalpha() for token in tokenizer.get_added_tokens_decoder().values()):
        return tokenizer
    plain = Tokenizer(tokenizer.model)
    plain.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    return plain


class WordEncoder:
    """Encodes texts word by word, keeping the ids of words it has met.

    A tokenizer that drops white space and lower-cases never merges across white space
    or from a letter into the full stop or comma behind it, so a text's ids are the ids
    of its pieces in a row. The cache is emptied when it is full.
    """

    def __init__(self, tokenizer_file: str, dtype: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.plain = _without_rewriting(self.tokenizer)
        self.code = np.dtype(dtype).char
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        # Lower-casing other letters first may change how they and their marks are joined.
        split = [(text.lower() if text.isascii() else text).replace("\n", " ").split(" ") for text in texts]
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
        found = [list(map(self.known.get, words)) for words in split]
        missing = [[i for i, ids in enumerate(row) if ids is None] for row in found]
        self._learn({words[i] for words, places in zip(split, missing) for i in places})
        for words, row, places in zip(split, found, missing):
            for i in places:
                row[i] = self.known[words[i]]
        return [b"".join(row) for row in found]

    def _learn(self, words: set[str]) -> None:
        parts = {word: self._parts(word) for word in words if not word.isalpha()}
        new = {part for pair in parts.values() for part in pair}.difference(self.known)
        letters = {part for part in new if part.isalpha()}.union(words.difference(parts))
        plain, other = [], []
        for word in letters:
            (plain if word.isascii() and word.islower() else other).append(word)
        for tokenizer, found in ((self.plain, plain), (self.tokenizer, other)):
            for i in range(0, len(found), 500):
                self._learn_letters(tokenizer, found[i:i + 500])
        rest = [part for part in new if not part.isalpha()]
        for part, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self.known[part] = array(self.code, found.ids).tobytes()
        for word, (core, mark) in parts.items():
            self.known[word] = self.known[core] + self.known[mark] if mark else self.known[core]

    @staticmethod
    def _parts(word: str) -> tuple[str, str]:
        """A word and the full stop or comma after its last letter. Letters that normalising or
        lower-casing turns into a letter and a mark keep what follows them."""
        if word[-1:] not in (".", ","):
            return word, ""
        core = word[:-1]
        ends = core[-1:].isalpha() if core.isascii() else unicodedata.normalize("NFC", core).lower()[-1:].isalpha()
        return (core, word[-1]) if ends else (word, "")

    def _learn_letters(self, tokenizer, words: list[str]) -> None:
        """Words of letters alone never merge across a space: encode them as one text."""
        found = tokenizer.encode(" ".join(words), add_special_tokens=False)
        at, starts = np.array(found.word_ids), np.arange(len(words) + 1)
        if at[-1] != len(words) - 1:  # the tokenizer cuts some words in pieces of its own
            at = np.array(found.offsets, np.int64).reshape(-1, 2)[:, 0]
            starts = np.cumsum([0, *(len(word) + 1 for word in words)])
        ids, size = array(self.code, found.ids).tobytes(), array(self.code).itemsize
        ends = (np.searchsorted(at, starts) * size).tolist()
        self.known.update((word, ids[start:end]) for word, start, end in zip(words, ends, ends[1:]))


_encoders: dict[tuple[str, str], WordEncoder] = {}


def _encoder(tokenizer_file: str, dtype: str) -> WordEncoder:
    """One encoder per worker process, so that later tasks find its words known."""
    key = (tokenizer_file, dtype)
    if key not in _encoders:
        _encoders[key] = WordEncoder(tokenizer_file, dtype)
    return _encoders[key]


def _open_folder(folder: str) -> tuple[pafs.FileSystem, str]:
    """The store behind a folder's URI or path; local files are mapped into memory."""
    store, path = pafs.FileSystem.from_uri(folder)
    return (pafs.LocalFileSystem(use_mmap=True) if isinstance(store, pafs.LocalFileSystem) else store), path


def vocabulary_dtype(tokenizer_file: str, end_id: int) -> str:
    """'<u2' when every id of the vocabulary and the end id fit, else '<u4'."""
    from tokenizers import Tokenizer

    size = max(Tokenizer.from_file(tokenizer_file).get_vocab(with_added_tokens=True).values(), default=0)
    return "<u2" if max(size, end_id) < 2**16 else "<u4"


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int = 2,
                      id_col: str = "doc_id", text_col: str = "text", order: Column | None = None) -> TokenFiles:
    """Encode every text, append ``end_id`` and write the files described above to ``folder``.

    Documents are in ascending order of their ids, or of ``order``.

    A null or empty text is its end id alone; a null id sorts first; rows that share an
    id are all written, ordered by text. Other columns are ignored. An empty table gives
    no files. ``folder`` must be one that all executors share. A task that runs again
    writes under a new name, and only the names of tasks that succeeded are used.
    """
    spark = docs.sparkSession
    dtype = vocabulary_dtype(tokenizer_file, end_id)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        name = f"{part:06d}-{uuid.uuid4().hex}"
        store, path = _open_folder(folder)
        encoder, end = _encoder(tokenizer_file, dtype), np.array([end_id], dtype).tobytes()
        width, keys, sizes, out = len(end), [], [], None
        for batch in batches:
            if out is None and batch.num_rows:
                out = store.open_output_stream(f"{path}/{name}.ids")
            for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                rows = batch.slice(at, TEXTS_AT_ONCE)
                texts = [text or "" for text in rows.column(1).to_pylist()]
                for key, ids in zip(rows.column(0).to_pylist(), encoder.encode(texts)):
                    out.write(ids + end)
                    keys.append(NULL_ID if key is None else key)
                    sizes.append(len(ids) // width + 1)
        if out is not None:
            out.close()
            for suffix, values in (("docs", keys), ("sizes", sizes)):
                with store.open_output_stream(f"{path}/{name}.{suffix}") as side:
                    side.write(np.array(values, "<i8").tobytes())
            yield pa.RecordBatch.from_pydict({
                "part": pa.array([part], pa.int32()), "name": [name],
                "n_docs": [len(sizes)], "n_tokens": [sum(sizes)],
            })

    _open_folder(folder)[0].create_dir(_open_folder(folder)[1], recursive=True)
    rows = docs.select(docs[id_col].cast("long").alias("key"), docs[text_col].alias("words"),
                       *([] if order is None else [order.alias("place")]))
    by = "key" if order is None else "place"
    ordered = rows.repartitionByRange(by).sortWithinPartitions(by, "words")
    written = materialize(ordered.mapInArrow(write, _PARTS), spark).orderBy("part").collect()
    starts = np.cumsum([0] + [r.n_tokens for r in written])
    files = TokenFiles(folder, dtype, tuple(
        (r.name, int(start), r.n_docs, r.n_tokens) for r, start in zip(written, starts)))
    _write_offsets(spark, files)
    return files


def _part_rows(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """One row and one partition per file group."""
    rows = spark.createDataFrame(list(files.parts), "name string, first long, n_docs long, n_tokens long")
    return rows.repartition(max(1, len(files.parts)))


def _write_offsets(spark: SparkSession, files: TokenFiles) -> None:
    folder = files.folder

    def rebase(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = _open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                with store.open_input_file(f"{path}/{row['name']}.sizes") as side:
                    sizes = np.frombuffer(side.read(), "<i8")
                with store.open_output_stream(f"{path}/{row['name']}.offsets") as out:
                    out.write((row["first"] + np.concatenate([[0], np.cumsum(sizes)])).astype("<i8").tobytes())
            yield batch.select(["name"])

    _part_rows(spark, files).mapInArrow(rebase, "name string").count()


def read_documents(folder: str, name: str, dtype: str) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """(document id, first token in the corpus, ids) of each document of one file group."""
    store, path = _open_folder(folder)
    whole = {}
    for suffix in ("docs", "offsets", "ids"):
        with store.open_input_file(f"{path}/{name}.{suffix}") as file:
            whole[suffix] = file.read_buffer()
    keys, offsets = np.frombuffer(whole["docs"], "<i8"), np.frombuffer(whole["offsets"], "<i8")
    ids = np.frombuffer(whole["ids"], dtype)
    for i, key in enumerate(keys.tolist()):
        start, end = int(offsets[i]), int(offsets[i + 1])
        yield None if key == NULL_ID else key, start, ids[start - offsets[0]:end - offsets[0]]


def document_digests(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """Read the files back: per document its id, start, number of ids and the unsigned
    crc32 of the ids as little-endian unsigned 32-bit integers."""
    folder, dtype = files.folder, files.dtype

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = [(key, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes()))
                        for key, start, ids in read_documents(folder, name, dtype)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, pa.int64()) for column in zip(*rows)],
                    ["doc_id", "start", "n_tokens", "ids_crc32"])

    return _part_rows(spark, files).select(F.col("name")).mapInArrow(
        digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
