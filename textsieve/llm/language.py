"""Language identification with unigram pieces, summed over every segmentation.

Each language has a probability for every piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; its probability in a language is
the sum over all of them, which a forward pass over the word's bytes computes
without listing any.  A text's score is the product over its words.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from textsieve.llm.storage import read_corpus_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
UNDETERMINED = "und"

#: Pieces of up to eight bytes fit one unsigned integer, so a lookup is exact.
LONGEST_PIECE = 8
#: Letters of a word scored together; a longer run of letters is scored in spans of this many.
WORD_SPAN = 24
LETTERS = re.compile(r"[^\W\d_]{1,%d}" % WORD_SPAN)
#: Share of every piece probability taken from the average of all languages.
SHARED_SHARE = 0.02
#: Share of the learned words so odd that no whole text is as unlikely.
ODD_SHARE = 0.01
#: Distinct words remembered by a Python worker, and characters looked at together.
REMEMBERED_WORDS = 400_000
CHARS_TOGETHER = 2_000_000


def read_pieces(tokenizer_dir: str | None = None) -> np.ndarray:
    """Sorted keys of the public vocabulary's pieces of up to eight bytes."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, VOCABULARY_FILE), "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]) for line in lines}
    pieces |= {bytes([b]) for b in range(1, 256)}
    return np.array(sorted({int.from_bytes(p, "big") for p in pieces if len(p) <= LONGEST_PIECE} - {0}), dtype=np.uint64)


def same_length_groups(words: list[bytes], most: int = 8192) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words of equal byte length as matrices, with their positions in ``words``."""
    lengths = np.array([len(w) for w in words])
    order = np.argsort(lengths, kind="stable")
    for group in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        for at in range(0, len(group), most):
            rows = group[at:at + most]
            flat = np.frombuffer(b"".join(words[i] for i in rows), dtype=np.uint8)
            yield rows, flat.reshape(len(rows), -1).astype(np.uint64)


def piece_ids(pieces: pd.Index, letters: np.ndarray) -> list[np.ndarray]:
    """For each piece length, the piece that starts at each byte of each word, or -1."""
    found, key = [], np.zeros_like(letters)
    for length in range(1, min(LONGEST_PIECE, letters.shape[1]) + 1):
        starts = letters.shape[1] - length + 1
        key = (key[:, :starts] << np.uint64(8)) | letters[:, length - 1:]
        found.append(pieces.get_indexer(key.ravel()).reshape(key.shape))
    return found


def log_probabilities(pieces: pd.Index, chances: np.ndarray, words: list[bytes]) -> np.ndarray:
    """Log of the summed probability of all segmentations: one row a word, one column a language.

    ``chances`` has a row for each piece and a last row of zeros for "no piece".
    """
    out = np.zeros((len(words), chances.shape[1]))
    for rows, letters in same_length_groups(words):
        ids, size = piece_ids(pieces, letters), letters.shape[1]
        forward = np.zeros((size + 1, len(rows), chances.shape[1]))
        forward[0], scale = 1.0, np.zeros((len(rows), chances.shape[1]))
        for end in range(1, size + 1):
            for length in range(1, min(LONGEST_PIECE, end) + 1):
                forward[end] += forward[end - length] * chances[ids[length - 1][:, end - length]]
            if end % LONGEST_PIECE == 0:  # long words would otherwise underflow
                top = forward[end].copy()
                forward[end - LONGEST_PIECE + 1:end + 1] /= top
                scale += np.log(top)
        out[rows] = np.log(forward[size]) + scale
    return out


def expected_counts(pieces: pd.Index, chances: np.ndarray, words: list[bytes], counts: np.ndarray) -> np.ndarray:
    """How often each piece is expected in the counted words, over all their segmentations."""
    total = np.zeros(len(chances))
    for rows, letters in same_length_groups(words):
        ids, size = piece_ids(pieces, letters), letters.shape[1]
        forward, backward = np.zeros((size + 1, len(rows))), np.zeros((size + 1, len(rows)))
        forward[0] = backward[size] = 1.0
        for end in range(1, size + 1):
            for length in range(1, min(LONGEST_PIECE, end) + 1):
                forward[end] += forward[end - length] * chances[ids[length - 1][:, end - length]]
        for start in range(size - 1, -1, -1):
            for length in range(1, min(LONGEST_PIECE, size - start) + 1):
                found = ids[length - 1][:, start]
                through = chances[found] * backward[start + length]
                backward[start] += through
                total += np.bincount(found % len(chances), forward[start] * through * counts[rows] / forward[size], len(chances))
    total[-1] = 0
    return total


@dataclass
class LanguageModel:
    """Piece probabilities of the learned languages; scores whole texts.

    ``floors`` has for each language the log-probability a letter below which
    a text doesn't resemble what was learned.
    """

    languages: list[str]
    keys: np.ndarray
    chances: np.ndarray
    floors: np.ndarray

    def __post_init__(self) -> None:
        self.pieces = pd.Index(self.keys)
        self.known: dict[str, int] = {}
        self.scores = np.empty((0, len(self.languages)))

    def __getstate__(self) -> dict:
        return {"languages": self.languages, "keys": self.keys, "chances": self.chances, "floors": self.floors}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def word_rows(self, words: np.ndarray) -> np.ndarray:
        """Rows of ``scores`` for distinct words, scoring those not met before."""
        new = [w for w in words if w not in self.known]
        if new:
            if len(self.known) + len(new) > REMEMBERED_WORDS:
                self.known, self.scores, new = {}, self.scores[:0], list(words)
            self.known.update(zip(new, range(len(self.scores), len(self.scores) + len(new))))
            added = log_probabilities(self.pieces, self.chances, [b" " + w.encode("utf-8", "replace") for w in new])
            self.scores = np.concatenate([self.scores, added])
        return np.fromiter((self.known[w] for w in words), dtype=np.int64, count=len(words))

    def total_scores(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Log-probability of each text in each language, and its letters, with one more for each word."""
        total = np.zeros((len(texts), len(self.languages)))
        letters = np.zeros(len(texts), dtype=np.int64)
        words: list[str] = []
        owners: list[tuple[int, int]] = []

        def add_up() -> None:
            if words and self.languages:
                codes, distinct = pd.factorize(np.array(words, dtype=object))
                rows = self.word_rows(distinct)
                scores = self.scores[rows][codes]
                ends = np.cumsum([n for _, n in owners])
                total[[i for i, _ in owners]] += np.add.reduceat(scores, np.r_[0, ends[:-1]])
            words.clear()
            owners.clear()

        held = 0
        for i, text in enumerate(texts):
            found = LETTERS.findall(text.lower()) if text else []
            if found:
                letters[i] = sum(map(len, found)) + len(found)
                words += found
                owners.append((i, len(found)))
                held += len(text)
            if held > CHARS_TOGETHER:
                add_up()
                held = 0
        add_up()
        return total, letters

    def recognized(self, texts: list[str | None]) -> np.ndarray:
        """Whether each text has letters and resembles learned text; without any, letters are enough."""
        total, letters = self.total_scores(texts)
        if not self.languages:
            return letters > 0
        best = total.argmax(axis=1)
        return (letters > 0) & (total.max(axis=1) >= self.floors[best] * letters)

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and posterior probability of each text."""
        total, letters = self.total_scores(texts)
        lettered = letters > 0
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        posterior = np.exp(total - total.max(axis=1, keepdims=True))
        posterior /= posterior.sum(axis=1, keepdims=True)
        best = posterior.argmax(axis=1)
        return ([self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)],
                np.where(lettered, posterior.max(axis=1), 0.0))


def sample_word_counts(labelled: DataFrame, docs_per_language: int, words_per_language: int) -> pd.DataFrame:
    """The commonest words of each language with their counts, from a bounded sample of documents."""
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return pd.DataFrame({"lang": [], "word": [], "n": []})
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = F.lit(False)
    for lang, n in sorted(sizes.items()):
        chosen = chosen | ((F.col("lang") == lang) & (place < max(1, round(1_000_000 * min(1.0, docs_per_language / n)))))
    words = (labelled.where(chosen)
             .select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
             .where("word <> ''").groupBy("lang", "word").agg(F.count("*").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word"))
    return words.withColumn("place", rank).where(F.col("place") <= words_per_language).drop("place").toPandas()


def fit_language_model(labelled: DataFrame, tokenizer_dir: str | None = None, docs_per_language: int = 2000,
                       words_per_language: int = 20_000, passes: int = 4) -> LanguageModel:
    """Learn piece probabilities from (doc_id, text, lang) rows.

    About ``docs_per_language`` documents of each language are read, chosen by a
    hash of their id, and of their words the ``words_per_language`` commonest.
    Rows without text or language teach nothing.  No rows give a model without
    languages, which calls every text undetermined.
    """
    words = sample_word_counts(labelled.select("doc_id", "text", "lang").where("text is not null and lang is not null"),
                               docs_per_language, words_per_language)
    keys = read_pieces(tokenizer_dir)
    pieces, languages, learned = pd.Index(keys), sorted(set(words["lang"])), []
    for lang in languages:
        own = words[words["lang"] == lang]
        spelled = [b" " + w[:WORD_SPAN].encode("utf-8", "replace") for w in own["word"]]
        counts = own["n"].to_numpy(dtype=float)
        chances = np.r_[np.full(len(keys), 1 / len(keys)), 0.0]
        for _ in range(passes):
            found = expected_counts(pieces, chances, spelled, counts) + np.r_[np.full(len(keys), 1e-3), 0.0]
            chances = found / found.sum()
        learned.append(chances)
    table = np.array(learned).reshape(len(languages), len(keys) + 1).T
    if languages:
        table = (1 - SHARED_SHARE) * table + SHARED_SHARE * table.mean(axis=1, keepdims=True)
    floors = [least_score(pieces, table[:, [i]], words[words["lang"] == lang]) for i, lang in enumerate(languages)]
    return LanguageModel(languages, keys, table, np.array(floors))


def least_score(pieces: pd.Index, chances: np.ndarray, words: pd.DataFrame) -> float:
    """The log-probability a letter that all but a share of ``ODD_SHARE`` of the distinct words reach."""
    spelled = [w[:WORD_SPAN] for w in words["word"]]
    scores = log_probabilities(pieces, chances, [b" " + w.encode("utf-8", "replace") for w in spelled])[:, 0] / np.array([len(w) + 1 for w in spelled])
    return float(np.quantile(scores, ODD_SHARE, method="lower"))


def language_column(model: LanguageModel, text: str = "text"):
    """Column of (lang_pred, score) for a text column."""

    @F.pandas_udf("lang_pred string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        languages, scores = model.predict(texts.tolist())
        return pd.DataFrame({"lang_pred": languages, "score": scores})

    return identify(F.col(text))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score) of every row of ``docs``.

    Null texts and texts without a letter are undetermined with score 0.  Every
    row is answered on its own, so repeated rows get equal answers; other
    columns are ignored.
    """
    return (docs.select("doc_id", language_column(model).alias("found"))
            .select("doc_id", "found.lang_pred", "found.score"))


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` that resemble text of a learned language, with all their columns.

    A text goes if a letter of it is less likely, on average, than in nearly
    all single words that its likeliest language was learned from.  A model
    without languages keeps every text with a letter.
    """

    @F.pandas_udf("boolean")
    def recognized(texts: pd.Series) -> pd.Series:
        return pd.Series(model.recognized(texts.tolist()))

    return docs.where(recognized("text"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from four fifths of them by a hash of the id."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = identify_languages(docs, fit_language_model(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
