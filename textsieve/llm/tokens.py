"""Byte-level BPE encoding and decoding of texts of any length, as a tree of halves.

A text is cut in two, each half is encoded by itself, and the halves are
joined by encoding anew only a window around the cut.  The window grows to the
nearest places where a word ends before a space: the split pattern never
matches across such a place, whatever stands on either side, so all tokens
outside the window are final.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from textsieve.llm.storage import read_corpus_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
#: The pattern that belongs to the public rank file; each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters, and tokens, that are handled in one piece.
LEAF = 1 << 16
#: Texts that a task holds with their ids at once.
TEXTS = 500


def last_word_end(text: str) -> int:
    """The last place where a space or line break follows a word, or 0."""
    at = len(text)
    while (at := max(text.rfind(" ", 0, at), text.rfind("\n", 0, at))) > 0:
        if not text[at - 1].isspace():
            return at
    return 0


def first_word_end(text: str) -> int:
    """The first place where a space or line break follows a word, or the text's length."""
    at = 0
    while True:
        found = [p for p in (text.find(" ", at + 1), text.find("\n", at + 1)) if p > 0]
        if not found:
            return len(text)
        at = min(found)
        if not text[at - 1].isspace():
            return at


class ByteTokenizer:
    """Encodes and decodes with a public rank file; travels to tasks as its ranks."""

    def __init__(self, ranks: dict[bytes, int], leaf: int = LEAF) -> None:
        self.ranks, self.leaf = ranks, leaf
        self._encoding: tiktoken.Encoding | None = None
        self._pieces: dict[int, bytes] = {}

    @classmethod
    def read(cls, tokenizer_dir: str | None = None, leaf: int = LEAF) -> ByteTokenizer:
        with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as lines:
            return cls({base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, lines)}, leaf)

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "leaf": self.leaf}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def _whole(self, text: str) -> np.ndarray:
        if self._encoding is None:
            self._encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=self.ranks, special_tokens={})
        return np.array(self._encoding.encode_ordinary(text), dtype=np.int32)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of ``text``, equal to encoding it in one piece."""
        if len(text) <= self.leaf:
            return self._whole(text)
        left, right = text[:len(text) // 2], text[len(text) // 2:]
        return self.join(left, self.encode(left), right, self.encode(right))

    def join(self, left: str, left_ids: np.ndarray, right: str, right_ids: np.ndarray) -> np.ndarray:
        """Token ids of ``left + right`` from those of both."""
        start, end = last_word_end(left), first_word_end(right)
        before = len(left_ids) - len(self._whole(left[start:]))
        after = len(self._whole(right[:end]))
        return np.concatenate([left_ids[:before], self._whole(left[start:] + right[:end]), right_ids[after:]])

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that ``ids`` stand for: those of the first half, then those of the second."""
        if len(ids) > self.leaf:
            return self.decode(ids[:len(ids) // 2]) + self.decode(ids[len(ids) // 2:])
        if not self._pieces:
            self._pieces = {rank: piece for piece, rank in self.ranks.items()}
        return b"".join(map(self._pieces.__getitem__, ids.tolist()))


def token_ids(tokenizer: ByteTokenizer, text: str = "text") -> Column:
    """Column of token ids of a text column; a null text has none."""

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return pd.Series([tokenizer.encode(text or "") for text in texts], dtype=object)

    return encode(F.col(text))


def decoded_bytes(tokenizer: ByteTokenizer, ids: str = "ids") -> Column:
    """Column of the bytes that a column of token ids stands for."""

    @F.pandas_udf("binary")
    def decode(rows: pd.Series) -> pd.Series:
        return pd.Series([tokenizer.decode(np.asarray(ids)) for ids in rows], dtype=object)

    return decode(F.col(ids))


def encode_documents(docs: DataFrame, tokenizer: ByteTokenizer) -> DataFrame:
    """(doc_id, ids) of every row; null and empty texts have no ids, other columns are ignored."""
    return docs.select("doc_id", token_ids(tokenizer).alias("ids"))


def decode_documents(encoded: DataFrame, tokenizer: ByteTokenizer) -> DataFrame:
    """``encoded``, (doc_id, ids), with the ``decoded`` bytes."""
    return encoded.select("doc_id", "ids", decoded_bytes(tokenizer).alias("decoded"))


def map_coded(docs: DataFrame, tokenizer: ByteTokenizer, describe: Callable[[str, np.ndarray, bytes], tuple], fields: str) -> DataFrame:
    """doc_id of every row and the ``fields`` that ``describe`` makes of its text, the text's ids and their decoding.

    Each text is encoded once, and few texts are held at a time.  A null text is as an empty one.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    schema = T.StructType([docs.schema["doc_id"], *docs.sparkSession.createDataFrame([], fields).schema])
    types = to_arrow_schema(schema)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part, rows = batch.slice(at, TEXTS), []
                for text in part["text"].to_pylist():
                    ids = tokenizer.encode(text)
                    rows.append(describe(text, ids, tokenizer.decode(ids)))
                values = [pa.array(column, kind) for column, kind in zip(zip(*rows), types.types[1:])]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *values], types.names)

    return docs.mapInArrow(code, schema)


def with_tokens(docs: DataFrame, tokenizer: ByteTokenizer) -> DataFrame:
    """(doc_id, ids, n_tokens, exact) of every row; ``exact`` says that the ids decode to the text."""
    return map_coded(docs, tokenizer, lambda text, ids, decoded: (ids, len(ids), decoded == text.encode()), "ids array<int>, n_tokens int, exact boolean")


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of what they decode to."""
    def digests(text: str, ids: np.ndarray, decoded: bytes) -> tuple:
        return len(ids), sha256(" ".join(map(str, ids.tolist())).encode()).hexdigest(), sha256(decoded).hexdigest()

    docs = read_corpus_table(spark, data_dir, "documents")
    return map_coded(docs, ByteTokenizer.read(), digests, "n_tokens long, ids_sha256 string, decoded_sha256 string")
