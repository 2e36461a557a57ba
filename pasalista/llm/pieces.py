"""Encode texts into subword pieces that keep their place in the text, and decode them.

A piece model first normalises a text: it replaces the longest prefix that its compiled
character map knows, then the next one, and writes spaces as a visible mark. Here this is
done with a record of where each normalised byte comes from. The model then splits the
normalised text, and each piece is projected to the bytes of the text that it stands for.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE_MARK = "▁".encode()
BYTES_AT_ONCE = 1 << 20
MAX_KNOWN_WORDS, WORDS_AT_ONCE = 300_000, 500


def character_map(compiled: bytes) -> dict[bytes, bytes]:
    """The rules of a compiled character map: what to replace, and with what.

    The map is the size of a double-array trie, the trie's 32-bit units, and the replacements,
    each ended by a zero byte. In a unit, bits 0-7 and 31 are the label, bit 8 says that a key
    ends here, and bits 10-30 are the offset of the children, times 256 if bit 9 is set. A
    key's value, in the first child, is where its replacement starts.
    """
    if not compiled:
        return {}
    size = int.from_bytes(compiled[:4], "little")
    units, texts = np.frombuffer(compiled, "<u4", size // 4, 4).astype(np.int64), compiled[4 + size:]
    offset = lambda unit: (unit >> 10) << ((unit & 0x200) >> 6)
    rules, byte = {}, np.arange(1, 256)
    keys, at = [b""], np.array([offset(units[0])])
    while len(at):  # all keys of one length at a time
        child = at[:, None] ^ byte
        inside = child < len(units)
        row, column = np.nonzero(inside & (units[np.where(inside, child, 0)] & 0x800000FF == byte))
        found = units[child[row, column]]
        keys, at = [keys[r] + bytes((b,)) for r, b in zip(row.tolist(), byte[column].tolist())], child[row, column] ^ offset(found)
        for i in np.nonzero(found >> 8 & 1)[0].tolist():
            start = int(units[at[i]] & 0x7FFFFFFF)
            rules[keys[i]] = texts[start:texts.index(b"\0", start)]
    return rules


class Normalizer:
    """Normalises as the settings of a piece model say. ``starts`` and ``ends`` of the result give
    the bytes of the source behind each normalised byte; marks put before the text have none."""

    def __init__(self, spec, mark_after_words: bool = False):
        if mark_after_words:
            raise ValueError("models that mark spaces after words are not supported")
        rules = character_map(spec.precompiled_charsmap)
        self.spec = spec
        self.rules = {key.decode(): value for key, value in rules.items()}
        longest: dict[str, int] = {}
        for key in self.rules:
            longest[key[0]] = max(longest.get(key[0], 0), len(key))
        self.longest = longest
        self.first = re.compile("[" + "".join(map(re.escape, sorted(longest))) + "]") if longest else None

    def _replace(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Apply the character map, always to the longest prefix that it knows."""
        raw = text.encode()
        data, whole = np.frombuffer(raw, np.uint8), np.arange(len(raw), dtype=np.int32)
        if not self.first:
            return data, whole, whole + 1
        parts, done, at, byte_at, seen = [], 0, 0, 0, 0
        while match := self.first.search(text, at):
            at = match.start()
            key = next((text[at:at + n] for n in range(self.longest[text[at]], 0, -1) if text[at:at + n] in self.rules), None)
            if key is None:
                at += 1
                continue
            byte_at += len(text[seen:at].encode())
            seen, end, new = at, byte_at + len(key.encode()), np.frombuffer(self.rules[key], np.uint8)
            parts += [(data[done:byte_at], whole[done:byte_at], whole[done:byte_at] + 1),
                      (new, np.full(len(new), byte_at, np.int32), np.full(len(new), end, np.int32))]
            at, seen, byte_at, done = at + len(key), at + len(key), end, end
        parts.append((data[done:], whole[done:], whole[done:] + 1))
        return tuple(map(np.concatenate, zip(*parts)))

    def __call__(self, text: str) -> tuple[bytes, np.ndarray, np.ndarray]:
        data, starts, ends = self._replace(text)
        blank = data == 0x20
        if self.spec.remove_extra_whitespaces:  # keep a space only after a word, and none at the end
            keep = ~(blank & np.concatenate([[True], blank[:-1]]))
            if blank.any() and keep.any():
                keep[np.nonzero(~blank)[0][-1] + 1:] = False
            data, starts, ends, blank = data[keep], starts[keep], ends[keep], blank[keep]
        if self.spec.add_dummy_prefix and len(data):
            data, starts, ends, blank = (np.concatenate([np.array([x], a.dtype), a]) for x, a in (
                (0x20, data), (0, starts), (0, ends), (True, blank)))
        if self.spec.escape_whitespaces:
            width = np.where(blank, len(SPACE_MARK), 1)
            return data.tobytes().replace(b" ", SPACE_MARK), np.repeat(starts, width), np.repeat(ends, width)
        return data.tobytes(), starts, ends


class PieceEncoder:
    """A piece model with its normalisation done here. Needs a model that writes unknown
    characters as bytes, so that every piece has a known length.

    Pieces are merged from neighbouring characters. If no piece of the vocabulary has a space
    mark after another character, nothing is ever merged across the start of a word, and each
    word with the marks before it has the same pieces in every text. Such words are split once.
    """

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        if not proto.trainer_spec.byte_fallback:
            raise ValueError("the piece model does not write unknown characters as bytes")
        spec = sentencepiece_model_pb2.NormalizerSpec()
        spec.CopyFrom(proto.normalizer_spec)
        self.normalize = Normalizer(spec, proto.trainer_spec.treat_whitespace_as_suffix)
        is_byte = sentencepiece_model_pb2.ModelProto.SentencePiece.BYTE
        self.widths = np.array([1 if piece.type == is_byte else len(piece.piece.encode()) for piece in proto.pieces])
        mark = SPACE_MARK.decode()
        whole_words = not any(mark in piece.piece.lstrip(mark) for piece in proto.pieces)
        self.words = re.compile(f"{mark}*[^{mark}]+|{mark}+") if whole_words else re.compile("(?s).+")
        self.known: dict[str, bytes] = {}
        as_is = proto.normalizer_spec
        as_is.precompiled_charsmap = b""
        as_is.add_dummy_prefix = as_is.remove_extra_whitespaces = as_is.escape_whitespaces = False
        self.splitter = SentencePieceProcessor(model_proto=proto.SerializeToString())
        self.whole = SentencePieceProcessor(model_proto=model)

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of a text's pieces, and where each starts and ends in its UTF-8 bytes."""
        normal, starts, ends = self.normalize(text)
        words = self.words.findall(normal.decode())
        new = list(set(words).difference(self.known))
        if len(self.known) + len(new) > MAX_KNOWN_WORDS:
            self.known, new = {}, list(set(words))
        for i in range(0, len(new), WORDS_AT_ONCE):
            self._learn(new[i:i + WORDS_AT_ONCE])
        ids = np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)
        borders = np.concatenate([[0], np.cumsum(self.widths[ids])]).astype(np.int64)
        if borders[-1] != len(normal):
            raise ValueError("the pieces do not cover the normalised text")
        return ids, starts[borders[:-1]], ends[borders[1:] - 1]

    def _learn(self, words: list[str]) -> None:
        """Split new words: as one text where each starts with a mark and has more than marks,
        the others alone."""
        mark = SPACE_MARK.decode()
        joined = [word for word in words if word[0] == mark != word[-1]] if len(words) > 1 else []
        for word in set(words).difference(joined):
            self.known[word] = np.array(self.splitter.encode(word), np.int32).tobytes()
        ids = np.array(self.splitter.encode("".join(joined)), np.int32)
        ends = np.cumsum([len(word.encode()) for word in joined], dtype=np.int64)
        borders = (4 * (np.searchsorted(np.cumsum(self.widths[ids]), ends) + 1)).tolist()
        raw = ids.tobytes()
        for word, start, end in zip(joined, [0, *borders], borders):
            self.known[word] = raw[start:end]


class _Model:
    """A model's bytes, read where the plan is made and sent along with the tasks."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self.data = file.read()
        self.digest = hashlib.sha256(self.data).hexdigest()

    def __eq__(self, other):
        return self.digest == other.digest

    def __hash__(self):
        return hash(self.digest)

    def encoder(self) -> PieceEncoder:
        return _encoder_of(self)


@lru_cache(maxsize=2)
def _encoder_of(model: _Model) -> PieceEncoder:
    """One encoder per worker process and model."""
    return PieceEncoder(model.data)


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Rows to handle at once: about BYTES_AT_ONCE bytes of text, or one longer text."""
    sizes, start, size = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_pylist(), 0, 0
    for i, length in enumerate(sizes):
        if size and size + length > BYTES_AT_ONCE:
            yield batch.slice(start, i - start)
            start, size = i, 0
        size += length
    if sizes:
        yield batch.slice(start)


def _encoded(batches: Iterator[pa.RecordBatch], encoder: PieceEncoder, add_begin: bool, add_end: bool) -> Iterator[pa.RecordBatch]:
    """(id, ids, starts, ends) of batches of (id, text)."""
    begin = [encoder.whole.bos_id()] if add_begin else []
    end = [encoder.whole.eos_id()] if add_end else []
    for part in (part for batch in batches for part in _slices(batch)):
        columns, counts = [[], [], []], [0]
        for text in part.column(1).to_pylist():
            text = text or ""
            found, last = encoder.encode(text), [len(text.encode())] * len(end)
            outer = ((begin, end), ([0] * len(begin), last), ([0] * len(begin), last))
            for column, (before, after), values in zip(columns, outer, found):
                column += [before, values, after]
            counts.append(counts[-1] + len(begin) + len(found[0]) + len(end))
        lists = [pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.array(np.concatenate(c).astype(np.int32))) for c in columns]
        yield pa.RecordBatch.from_arrays([part.column(0), *lists], names=[part.schema.names[0], "ids", "starts", "ends"])


def encode_pieces(docs: DataFrame, model_file: str, add_begin: bool = True, add_end: bool = True,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: (id, ids, starts, ends).

    ``ids`` are the ids that the piece model gives the whole text, however long it is, between
    its begin and end ids if asked for. ``starts`` and ``ends`` are the byte span of each in the
    UTF-8 text; begin and end ids, and a space mark put before the text, have empty spans. A
    null text counts as empty. Null or repeated ids are kept, and other columns are ignored.
    """
    model = _Model(model_file)
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType)] + [
        T.StructField(name, T.ArrayType(T.IntegerType(), False)) for name in ("ids", "starts", "ends")])

    return docs.select(docs[id_col], docs[text_col]).mapInArrow(
        lambda batches: _encoded(batches, model.encoder(), add_begin, add_end), schema)


def _decoded(lists: pa.ListArray, encoder: PieceEncoder) -> Iterator[tuple[np.ndarray, str]]:
    """The ids of each row and the text that the model makes of them."""
    ids, offsets = lists.values.to_numpy(zero_copy_only=False), lists.offsets.to_pylist()
    for start, end in zip(offsets, offsets[1:]):
        yield ids[start:end], encoder.whole.decode(ids[start:end].tolist())


def decode_pieces(ids: Column, model_file: str) -> Column:
    """The text that the piece model makes of a column of ids."""
    model = _Model(model_file)

    @F.arrow_udf(T.StringType())
    def decode(lists: pa.Array) -> pa.Array:
        return pa.array([text for _, text in _decoded(lists, model.encoder())], pa.string())

    return decode(ids)


def piece_checksums(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_tokens, ids_sha256, decoded_sha256) of what ``encode_pieces`` gives for each row.

    The first checksum is of the ids as little-endian unsigned 32-bit integers, the second of
    the UTF-8 text decoded from them. Both are taken in the task that encodes, so that no
    ids travel."""
    model = _Model(model_file)
    schema = T.StructType([T.StructField(id_col, docs.schema[id_col].dataType)]).add("n_tokens", "long").add(
        "ids_sha256", "string").add("decoded_sha256", "string")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, sha256 = model.encoder(), hashlib.sha256
        for part in _encoded(batches, encoder, True, True):
            rows = [(len(ids), sha256(ids.astype("<u4").tobytes()).hexdigest(), sha256(text.encode()).hexdigest())
                    for ids, text in _decoded(part.column(1), encoder)]
            kinds = (pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, zip(*rows), kinds)], names=schema.names)

    return docs.select(docs[id_col], docs[text_col]).mapInArrow(run, schema)
