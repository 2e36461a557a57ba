"""Small text helpers shared by the corpus operators."""

from __future__ import annotations

from array import array

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

ASCII_SPACE = b" \t\n\v\f\r"


def raw_text(text: Column) -> Column:
    """The UTF-8 bytes of a text, a null text being empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def raw_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(key, raw): the id and the UTF-8 bytes of each text, a null text being empty.

    Only these two columns leave the scan, whatever else the table holds. On bytes,
    ``split`` and ``lower`` know ASCII white space and A-Z alone.
    """
    return docs.select(docs[id_col].alias("key"), raw_text(docs[text_col]).alias("raw"))


#: For bytes.translate: A-Z in lower case, every other ASCII character but 0-9 and a-z a space.
LETTERS_AND_DIGITS = bytes(
    c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in bytes(range(256)).lower())


class WordNumbers(dict):
    """Numbers words in order of appearance; ``hashes`` has the 64-bit hash of each."""

    def __init__(self):
        super().__init__()
        self.hashes = array("Q")

    def __missing__(self, word: bytes) -> int:
        self.hashes.append(xxh64_intdigest(word))
        self[word] = number = len(self)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.int64, len(words))
