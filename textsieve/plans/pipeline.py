"""The stages of the section classifier, composed into one declarative plan.

    corpus files -> current versions -> length band -> normalise -> segment
      -> split by id hash -> train: term counts -> model
                          -> test:  tokens -> blocks -> score -> decide -> cells

Each stage is a function from DataFrames to a DataFrame, so Catalyst sees
the whole job: the side filter of the split depends only on the id and is
pushed below normalising and segmenting, so each side's books are cut once,
and the identical text-fetch shuffle of both sides is reused.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions import segment as sg
from textsieve.functions import text as tx
from textsieve.operators import corpus as corpus_ops
from textsieve.operators import model as model_ops
from textsieve.operators import segmentation as seg_ops
from textsieve.operators import split as split_ops
from textsieve.operators import tokens as token_ops
from textsieve.sources import tables


@dataclass(frozen=True)
class ClassifierParams:
    """Every knob of the job, with the defaults the classifier was tuned with."""
    path_prefix: str = tx.DEFAULT_PATH_PREFIX
    min_words: int = corpus_ops.CLASSIFY_MIN_WORDS
    max_words: int = corpus_ops.CLASSIFY_MAX_WORDS
    head_window: int = sg.DEFAULT_HEAD_WINDOW
    tail_window: int = sg.DEFAULT_TAIL_WINDOW
    min_token_length: int = tx.MIN_TOKEN_LENGTH
    test_fraction: float = split_ops.TEST_FRACTION
    seed: int = split_ops.SPLIT_SEED
    unseen_prob: float = model_ops.UNSEEN_PROB
    classes: tuple = field(default=seg_ops.CLASS_LABELS)
    tie_label: int | None = None
    input_glob: str | None = None

    def with_(self, **kw) -> "ClassifierParams":
        return replace(self, **kw)


DEFAULT = ClassifierParams()

#: Bytes of the archive for each task that sums the blocks of several lengths: what it holds grows with them.
SWEEP_BYTES = 32 << 20


def glob_to_regex(glob: str) -> str:
    """Java regex for a Hadoop-style path glob (``*``, ``?``, ``[...]``, ``{a,b}``)."""
    out, i, depth = ["^"], 0, 0
    while i < len(glob):
        ch = glob[i]
        if ch == "*":
            out.append("[^/]*")
        elif ch == "?":
            out.append("[^/]")
        elif ch == "[":
            j = glob.find("]", i + 1)
            if j < 0:
                out.append(r"\[")
            else:
                body = glob[i + 1:j]
                if body.startswith("!") or body.startswith("^"):
                    body = "^" + body[1:]
                out.append("[" + body.replace("\\", "\\\\") + "]")
                i = j
        elif ch == "{":
            depth += 1
            out.append("(?:")
        elif ch == "}" and depth:
            depth -= 1
            out.append(")")
        elif ch == "," and depth:
            out.append("|")
        elif ch == "\\" and i + 1 < len(glob):
            i += 1
            out.append("\\" + glob[i] if not glob[i].isalnum() else glob[i])
        else:
            out.append("\\" + ch if not ch.isalnum() else ch)
        i += 1
    out.append("$")
    return "".join(out)


def files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.corpus_files(spark, data_dir)


def current(files_df: DataFrame, p: ClassifierParams = DEFAULT) -> DataFrame:
    """Current version of every document, restricted to the input glob when one is given."""
    cur = corpus_ops.current_corpus(files_df, p.path_prefix)
    if p.input_glob and p.input_glob not in ("*", "all"):
        cur = cur.filter(F.col("path").rlike(glob_to_regex(p.input_glob)))
    return cur


def books(current_df: DataFrame, p: ClassifierParams = DEFAULT, keep=()) -> DataFrame:
    """Normalised texts (``doc_id, text_norm``) of the books in the length band, with the columns in ``keep``."""
    in_band = corpus_ops.books_in_band(current_df, p.min_words, p.max_words, keep)
    return corpus_ops.normalize_books(in_band, keep)


def annotated(books_df: DataFrame, p: ClassifierParams = DEFAULT) -> DataFrame:
    return seg_ops.annotate_books(books_df, p.head_window, p.tail_window)


def sections(annotated_df: DataFrame, keep=()) -> DataFrame:
    return seg_ops.segment_sections(annotated_df, keep)


def side(sections_df: DataFrame, which: str, p: ClassifierParams = DEFAULT) -> DataFrame:
    return split_ops.select_sections(sections_df, which, p.test_fraction, p.seed)


def corpus_sections(files_df: DataFrame, p: ClassifierParams = DEFAULT) -> DataFrame:
    """Labelled sections (doc_id, label, text) of every segmentable current book."""
    return sections(annotated(books(current(files_df, p), p), p))


def remap_labels(sections_df: DataFrame, mapping: dict | None) -> DataFrame:
    """Merge classes, e.g. {0: 0, 1: 1, 2: 0} pools header and footer."""
    if not mapping:
        return sections_df
    expr = None
    for src, dst in mapping.items():
        expr = (F.when(F.col("label") == src, F.lit(dst)) if expr is None
                else expr.when(F.col("label") == src, F.lit(dst)))
    return sections_df.withColumn("label", expr.otherwise(F.col("label")).cast("int"))


def train_tokens(sections_df: DataFrame, p: ClassifierParams = DEFAULT, keys=("doc_id", "label")) -> DataFrame:
    return token_ops.tokenize_sections(side(sections_df, "train", p), p.min_token_length, keys)


def train_counts(sections_df: DataFrame, p: ClassifierParams = DEFAULT) -> DataFrame:
    """Term counts of each class's training text, for several uses.

    With the filter stated before all uses their plans are equal, so one
    shuffle serves them and the train side is tokenised once.
    """
    return model_ops.class_term_counts(train_tokens(sections_df, p)).filter("label is not null and term is not null")


def model(sections_df: DataFrame, p: ClassifierParams = DEFAULT) -> DataFrame:
    """The trained word model (label, term, cnt, prob) from the train side."""
    counts = train_counts(sections_df, p)
    totals = model_ops.class_token_totals(counts, p.classes)
    return model_ops.train_model(counts, totals)


def test_arrays(sections_df: DataFrame, p: ClassifierParams = DEFAULT, keys=("doc_id", "label")) -> DataFrame:
    return token_ops.section_token_arrays(side(sections_df, "test", p).select(*keys, "text"),
                                          p.min_token_length)


def block_scores(sections_df: DataFrame, model_df: DataFrame, n: int,
                 p: ClassifierParams = DEFAULT, keys=("doc_id", "label")) -> DataFrame:
    """Log-likelihood of every disjoint n-token block of every test section."""
    return model_ops.score_blocks(test_arrays(sections_df, p, keys), model_df, n, p.classes, p.unseen_prob, keys)


def predictions(sections_df: DataFrame, model_df: DataFrame, n: int,
                p: ClassifierParams = DEFAULT) -> DataFrame:
    """(doc_id, label, block_id, predicted) for every test block."""
    scores = block_scores(sections_df, model_df, n, p)
    return model_ops.classify_scores(scores, p.classes, p.tie_label)


def sweep_partitions(files_df: DataFrame) -> int:
    """How many partitions keep the tasks of a sweep small, however large the archive is."""
    size = files_df.agg(F.sum("size_bytes")).first()[0] or 0
    return max(int(files_df.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-size // SWEEP_BYTES))


def sweep_predictions(sections_df: DataFrame, by_term: DataFrame, unseen: list[Column], ns,
                      p: ClassifierParams = DEFAULT, partitions: int | None = None) -> DataFrame:
    """Predictions at several block lengths from one tokenisation and one model join.

    ``by_term``, ``unseen`` and ``partitions`` are as in :func:`model_ops.score_tokens`.  The
    scored tokens are fanned out to every block length inside the section's
    partition, so the fan-out never crosses the network.
    """
    scored = model_ops.score_tokens(test_arrays(sections_df, p), by_term, unseen, p.classes, partitions=partitions)
    fanned = scored.drop("term").withColumn("n", F.explode(F.array(*[F.lit(int(n)) for n in ns])))
    scores = model_ops.sum_blocks(fanned, F.col("n"), p.classes, keys=("n", "doc_id", "label"))
    return model_ops.classify_scores(scores, p.classes, p.tie_label, keys=("n", "doc_id", "label", "block_id"))
