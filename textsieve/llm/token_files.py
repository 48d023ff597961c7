"""Token ids of a corpus in compact binary files, in ascending order of doc_id.

A file is a row of records, one for each document, of little-endian 64-bit
words: doc_id, whether there is one, the number of ids, the number of code
words, the first code word of every block of ids but the first, the Simple-8b
code words, and ``MARK``.  A block can be read without those before it.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Callable, Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsieve.llm.simple8b import pack, unpack
from textsieve.llm.storage import read_corpus_table
from textsieve.llm.word_encoding import encoder, read_vocabulary
from textsieve.session import shuffles_released, work_dir

#: Ends every record, so that cut-off files are noticed.
MARK = "TOKENS8\n"
HEAD = 4
#: Ids in a block, and bytes of text whose ids go into one file, about.
BLOCK, FILE_BYTES = 1024, 16 << 20
#: Texts that are encoded at once, and code words that are decoded at once.
TEXTS = 250
AT_ONCE = 1 << 18


def records(doc_ids: list, ids: np.ndarray, sizes: np.ndarray) -> list[bytes]:
    """The record of each document, without its mark; ``ids`` are those of all documents in a row."""
    blocks = -(-sizes // BLOCK)
    last = np.cumsum(blocks) - 1
    block_sizes = np.full(int(blocks.sum()), BLOCK)
    block_sizes[last[sizes > 0]] = (sizes - (blocks - 1) * BLOCK)[sizes > 0]
    words, firsts = pack(ids, block_sizes)
    firsts, after, made = np.r_[firsts, len(words)], last + 1, []
    for doc_id, size, start, end in zip(doc_ids, sizes.tolist(), (after - blocks).tolist(), after.tolist()):
        first, stop = firsts[start], firsts[end]
        head = [0 if doc_id is None else doc_id, doc_id is not None, size, stop - first]
        made.append(b"".join(part.astype("<i8").tobytes() for part in (np.array(head), firsts[start + 1:end] - first)) + words[first:stop].astype("<u8").tobytes())
    return made


def encoded_records(docs: DataFrame, vocabulary: str, end_id: int) -> DataFrame:
    """The record of each row of ``docs``, in their order; ``end_id`` follows the ids of every text, a null text has no others."""
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), TEXTS):
                part = batch.slice(at, TEXTS)
                ids, sizes = encoder(vocabulary).encode([text or "" for text in part["text"].to_pylist()])
                ids = np.insert(ids, np.cumsum(sizes), end_id)
                yield pa.RecordBatch.from_arrays([pa.array(records(part["doc_id"].to_pylist(), ids, sizes + 1), pa.binary())], ["record"])

    return docs.select("doc_id", "text").mapInArrow(encode, "record binary")


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int = 0) -> None:
    """Encode every text of ``docs`` and write the ids into new files in ``folder``.

    Documents without a doc_id come first, those that share one side by side.
    Empty texts have the end id only.  Other columns are ignored.  Beside the
    files, a table of one row for each says how many ids stand before it.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    in_order = docs.repartitionByRange(size // FILE_BYTES + 1, "doc_id").sortWithinPartitions("doc_id")
    with shuffles_released(spark):
        encoded_records(in_order, vocabulary, end_id).select(F.col("record").cast("string")).write.option("lineSep", MARK).text(f"{folder}/ids")

    def count(contents: pd.Series) -> pd.Series:
        return pd.Series([sum(size for _, size, _, _ in heads(content)) for content in contents], dtype="int64")

    counted = files(spark, folder).select("file", F.pandas_udf(count, "long")("content").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    counted.select("file", before.alias("before")).write.parquet(f"{folder}/starts")


def files(spark: SparkSession, folder: str) -> DataFrame:
    """(file, content) of each file of ids, numbered in their order."""
    read = spark.read.format("binaryFile").load(f"{folder}/ids")
    return read.select(F.regexp_extract("path", r"part-(\d+)[^/]*$", 1).cast("long").alias("file"), "content")


def heads(content: bytes) -> Iterator[tuple[int | None, int, int, int]]:
    """doc_id, number of ids, and where the code words start and end, of each record."""
    at, mark = 0, MARK.encode()
    while at < len(content):
        doc_id, known, size, words = struct.unpack_from("<4q", content, at)
        start = at + 8 * (HEAD + max(0, -(-size // BLOCK) - 1))
        at = start + 8 * words + len(mark)
        if content[at - len(mark):at] != mark:
            raise ValueError("not a whole file of token ids")
        yield doc_id if known else None, size, start // 8, start // 8 + words


def documents(content: bytes) -> Iterator[tuple[int | None, np.ndarray]]:
    """doc_id and ids of each document in a file; code words of many are decoded together."""
    words, held, n = np.frombuffer(content, dtype="<u8"), [], 0
    for head in chain(heads(content), [None]):
        if head is None or n > AT_ONCE:
            ids = unpack(np.concatenate([words[start:end] for _, _, start, end in held])) if held else words
            stops = np.cumsum([size for _, size, _, _ in held], dtype=np.int64)
            for (doc_id, size, _, _), stop in zip(held, stops.tolist()):
                yield doc_id, ids[stop - size:stop].astype(np.uint32)
            held, n = [], 0
        if head:
            held.append(head)
            n += head[3] - head[2]


def read_token_files(spark: SparkSession, folder: str, value: Callable[[np.ndarray], object] = np.ndarray.tolist, kind: str = "array<long>") -> DataFrame:
    """(doc_id, start, n_tokens, value) of every document in ``folder``.

    ``start`` counts the ids of all documents before it.  The value, of type
    ``kind``, is what ``value`` makes of a document's ids: by default the ids.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at, content in zip(batch["before"].tolist(), batch["content"]):
                found = documents(content)
                while rows := [(doc_id, len(ids), value(ids)) for doc_id, ids in islice(found, 1000)]:
                    doc_ids, sizes, values = zip(*rows)
                    stops = at + np.cumsum(sizes)
                    yield pd.DataFrame({"doc_id": pd.array(doc_ids, dtype="Int64"), "start": stops - sizes, "n_tokens": sizes, "value": values})
                    at = int(stops[-1])

    starts = spark.read.schema("file long, before long").parquet(f"{folder}/starts")
    return files(spark, folder).join(starts, "file").select("before", "content").mapInPandas(read, f"doc_id long, start long, n_tokens long, value {kind}")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place, number and checksum of every document's ids, from the files they are written to."""
    folder = work_dir(spark, "token-files")
    write_token_files(read_corpus_table(spark, data_dir, "documents"), folder, read_vocabulary())
    found = read_token_files(spark, folder, lambda ids: zlib.crc32(ids.astype("<u4").tobytes()), "long")
    return found.withColumnRenamed("value", "ids_crc32")
