"""Tokens, disjoint word blocks, bags of words and page-sized chunks.

Tokens are extracted once per section as an array and exploded with their
position; blocks are integer divisions of that position, so a block never
leaves its section and no sliding window is built.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from textsieve.functions import text as tx
from textsieve.functions.rows import explode_rows

DEFAULT_BLOCK_LENGTH = 10
DEFAULT_CHUNKS = 245


def section_token_arrays(sections: DataFrame, min_length: int = tx.MIN_TOKEN_LENGTH) -> DataFrame:
    """Replace ``text`` by ``toks`` (the token array) and ``n_tokens``; other columns are kept."""
    keep = [c for c in sections.columns if c != "text"]
    with_toks = sections.select(*keep, tx.tokens(F.col("text"), min_length).alias("toks"))
    return with_toks.withColumn("n_tokens", F.coalesce(F.size("toks"), F.lit(0)).cast("long"))


def tokenize_sections(sections: DataFrame, min_length: int = tx.MIN_TOKEN_LENGTH, keys=("doc_id", "label")) -> DataFrame:
    """One row per token: keys, pos, term."""
    arrays = section_token_arrays(sections.select(*keys, "text"), min_length)
    return explode_rows(arrays, list(keys), F.posexplode_outer("toks"), ["pos", "term"])


def term_counts(tokens: DataFrame, keys=("doc_id", "label")) -> DataFrame:
    """Occurrences of each term under ``keys``."""
    return tokens.groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("cnt"))


def doc_term_counts(books: DataFrame, min_length: int = tx.MIN_TOKEN_LENGTH) -> DataFrame:
    """Term counts of whole normalised books (``doc_id, text_norm``)."""
    toks = explode_rows(books, ["doc_id"], F.explode_outer(tx.tokens(F.col("text_norm"), min_length)), ["term"])
    return term_counts(toks, keys=("doc_id",))


def block_ids(n_blocks: F.Column) -> F.Column:
    """0 .. n_blocks - 1 as an array, empty when n_blocks is 0."""
    return F.slice(F.sequence(F.lit(0), n_blocks), 1, n_blocks)


def word_blocks(arrays: DataFrame, n: int = DEFAULT_BLOCK_LENGTH, keys=("doc_id", "label")) -> DataFrame:
    """Disjoint blocks of exactly ``n`` tokens, the remainder dropped.

    ``arrays`` comes from :func:`section_token_arrays`.  One row per block:
    keys, block_id and the block's tokens.
    """
    if n < 1:
        raise ValueError("block length must be at least 1")
    nb = (F.col("n_tokens") / F.lit(n)).cast("int")
    blocks = F.transform(block_ids(nb), lambda b: F.slice(F.col("toks"), b * n + 1, F.lit(n)))
    return (explode_rows(arrays, list(keys), F.posexplode_outer(blocks), ["block_id", "tokens"])
            .withColumn("block_id", F.col("block_id").cast("int")))


def block_tokens(arrays: DataFrame, n: int = DEFAULT_BLOCK_LENGTH, keys=("doc_id", "label")) -> DataFrame:
    """One row per token that falls in a complete block: keys, block_id, term."""
    if n < 1:
        raise ValueError("block length must be at least 1")
    exploded = explode_rows(arrays, [*keys, "n_tokens"], F.posexplode_outer("toks"), ["pos", "term"])
    return (exploded.filter(F.col("pos") < F.col("n_tokens") - F.col("n_tokens") % F.lit(n))
            .select(*keys, (F.col("pos") / F.lit(n)).cast("int").alias("block_id"), "term"))


def term_positions(arrays: DataFrame, keys=("doc_id", "label")) -> DataFrame:
    """One row per distinct term of a section: keys, n_tokens, term and the positions where it stands."""
    exploded = explode_rows(arrays, [*keys, "n_tokens"], F.posexplode_outer("toks"), ["pos", "term"])
    return exploded.groupBy(*keys, "n_tokens", "term").agg(F.collect_list("pos").alias("positions"))


def counts_by_block(positions: DataFrame, n: int, keep: list[str]) -> DataFrame:
    """How often a term stands in each complete block of ``n``: ``keep``, block_id, cnt.

    ``positions`` is as from :func:`term_positions`.  A row has all places of
    its term, so its sorted block numbers are counted run by run within the
    row, and no task holds a table of blocks.
    """
    complete = F.filter("positions", lambda pos: pos < F.col("n_tokens") - F.col("n_tokens") % F.lit(n))
    placed = positions.select(*keep, F.sort_array(F.transform(complete, lambda pos: (pos / F.lit(n)).cast("int"))).alias("blocks"))
    # The places where a run starts, and the end of the last one.
    blocks, last = F.col("blocks"), F.size("blocks")
    starts = F.filter(F.sequence(F.lit(0), last), lambda i: (i == 0) | (i == last) | (F.get(blocks, i) != F.get(blocks, i - 1)))
    runs = placed.select(*keep, "blocks", starts.alias("starts"))
    counts = F.transform(F.slice("starts", F.lit(1), F.size("starts") - 1), lambda start, k: F.struct(
        F.get(blocks, start).alias("block_id"), (F.get(F.col("starts"), k + 1) - start).cast("long").alias("cnt")))
    return explode_rows(runs, keep, F.inline_outer(counts), ["block_id", "cnt"])


def block_term_counts(arrays: DataFrame, n: int = DEFAULT_BLOCK_LENGTH, keys=("doc_id", "label")) -> DataFrame:
    """Bag of words of every block: keys, block_id, term, cnt."""
    return term_counts(block_tokens(arrays, n, keys), keys=(*keys, "block_id"))


def equal_chunks(bodies: DataFrame, k: int = DEFAULT_CHUNKS, text_col: str = "body") -> DataFrame:
    """Cut each text's words into ``k`` near-equal runs, losing no word.

    Chunk i holds words floor(i*N/k) up to floor((i+1)*N/k), joined by single
    spaces; short texts give empty chunks.  Always k rows per document.  The
    chunks are built as one array per document, so the word array is never
    copied into the k output rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = F.col("w")
    n = F.size(w).cast("long")

    def bound(i):
        return F.floor(i.cast("long") * n / F.lit(k)).cast("int")

    chunks = F.transform(
        F.sequence(F.lit(0), F.lit(k - 1)),
        lambda i: F.array_join(F.slice(w, bound(i) + 1, bound(i + 1) - bound(i)), " "))
    words = bodies.select("doc_id", tx.words(F.col(text_col)).alias("w"))
    return (explode_rows(words, ["doc_id"], F.posexplode_outer(chunks), ["chunk_id", "text"])
            .select("doc_id", F.col("chunk_id").cast("int").alias("chunk_id"), "text"))
