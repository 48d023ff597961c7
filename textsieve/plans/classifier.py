"""Training, scoring and evaluation jobs of the section classifier.

The model is trained once per job from the train side and joined to the
test side's tokens; block lengths only change how token positions are
grouped, so a sweep over several lengths reuses one tokenisation and one
model join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from textsieve.functions import text as tx
from textsieve.functions.rows import keep_where
from textsieve.operators import calibrate as cal
from textsieve.operators import evaluate as ev
from textsieve.operators import model as model_ops
from textsieve.operators import segmentation as seg_ops
from textsieve.operators import tokens as token_ops
from textsieve.plans import pipeline as pl
from textsieve.plans.sections import annotated_books, labelled_sections
from textsieve.session import stored
from textsieve.sources import tables

DEFAULT_N = 10
SWEEP_LENGTHS = (3, 5, 10, 15, 20, 25)
TWO_CLASS_MAPPING = {0: 0, 1: 1, 2: 0}


def _sections_and_model(spark, data_dir, p=pl.DEFAULT):
    secs = labelled_sections(spark, data_dir, p)
    return secs, pl.model(secs, p)


def class_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term counts of each class's training text."""
    return model_ops.class_term_counts(pl.train_tokens(labelled_sections(spark, data_dir)))


def class_token_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training tokens of each class."""
    counts = model_ops.class_term_counts(pl.train_tokens(labelled_sections(spark, data_dir)))
    return model_ops.class_token_totals(counts)


def train_class_term_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trained word model: P(term | class) without smoothing."""
    return _sections_and_model(spark, data_dir)[1]


def top_class_terms(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k most frequent training terms of each class."""
    return model_ops.top_class_terms(_sections_and_model(spark, data_dir)[1], k)


def approx_distinct_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated vocabulary size of each class's training text."""
    return model_ops.approx_distinct_terms(pl.train_tokens(labelled_sections(spark, data_dir)))


def word_blocks(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Disjoint n-token blocks of every test section."""
    return token_ops.word_blocks(pl.test_arrays(labelled_sections(spark, data_dir)), n)


def block_term_counts(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Bag of words of every test block."""
    return token_ops.block_term_counts(pl.test_arrays(labelled_sections(spark, data_dir)), n)


def term_probability(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Model probability of every term of every test block under every class."""
    secs, model = _sections_and_model(spark, data_dir)
    return model_ops.term_probability(pl.test_arrays(secs), model, n)


def _scores(spark, data_dir, n, p=pl.DEFAULT):
    secs, model = _sections_and_model(spark, data_dir, p)
    return pl.block_scores(secs, model, n, p)


def block_likelihood(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Log-likelihood of every test block under every class."""
    return model_ops.block_likelihood(_scores(spark, data_dir, n))


def block_posterior(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Posterior of every class for every test block, equal priors."""
    return model_ops.block_posterior(_scores(spark, data_dir, n))


def classify_blocks(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Predicted class of every test block."""
    return model_ops.classify_scores(_scores(spark, data_dir, n))


def _cells(spark, data_dir, n=DEFAULT_N, p=pl.DEFAULT):
    return ev.confusion_counts(model_ops.classify_scores(_scores(spark, data_dir, n, p), p.classes, p.tie_label))


def confusion_counts(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Test blocks per (actual, predicted) class pair that occurs."""
    return _cells(spark, data_dir, n)


def confusion_matrix(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """The filled confusion matrix, one row per actual class."""
    return ev.confusion_matrix(_cells(spark, data_dir, n))


def confusion_report_lines(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """The confusion matrix as the job's five report lines."""
    return ev.confusion_report_lines(ev.confusion_matrix(_cells(spark, data_dir, n)), n)


def accuracy(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Share of test blocks classified correctly."""
    return ev.accuracy(_cells(spark, data_dir, n), n)


def class_recall(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Per actual class, the share of its blocks classified correctly."""
    return ev.class_recall(_cells(spark, data_dir, n))


def class_precision(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Per predicted class, the share of its blocks that truly belong to it."""
    return ev.class_precision(_cells(spark, data_dir, n))


def metrics_summary(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Accuracy, recall and precision by class name."""
    return ev.metrics_summary(_cells(spark, data_dir, n), tables.section_classes(spark, data_dir))


def posterior_calibration(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """How much closer calibrated posteriors come to the truth, on books that calibration did not see.

    The fitted probabilities are kept as a table below the checkpoint folder.
    """
    scores = stored(_scores(spark, data_dir, n), "block-scores")
    fitting = tx.is_test_book(F.col("doc_id"), 0.5, 124)
    counts = stored(cal.confidence_counts(model_ops.block_posterior(scores), model_ops.classify_scores(scores), fitting), "confidence-counts")
    return cal.calibration_errors(counts, stored(cal.fit_calibration(counts), "calibrated-probabilities"))


def per_book_accuracy(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Blocks and correct blocks of every test section."""
    preds = model_ops.classify_scores(_scores(spark, data_dir, n))
    return preds.groupBy("doc_id", "label").agg(
        F.count(F.lit(1)).alias("n_blocks"),
        F.count_if(F.col("predicted") == F.col("label")).alias("n_correct"),
    ).withColumn("accuracy", F.col("n_correct").cast("double") / F.col("n_blocks").cast("double"))


def classify_new_books(spark: SparkSession, data_dir: str, n: int = DEFAULT_N,
                       p: pl.ClassifierParams = pl.DEFAULT) -> DataFrame:
    """Whole test books classified block by block, to locate their boilerplate."""
    annotated = seg_ops.with_reason(annotated_books(spark, data_dir, p))
    is_test = tx.is_test_book(F.col("doc_id"), p.test_fraction, p.seed)
    books = keep_where(annotated.select("doc_id", "text_norm", "reason"),
                       F.col("reason").isNull() & is_test, ["doc_id", "text_norm"])
    arrays = token_ops.section_token_arrays(books.withColumnRenamed("text_norm", "text"), p.min_token_length)
    model = pl.model(labelled_sections(spark, data_dir, p), p)
    scores = model_ops.score_blocks(arrays, model, n, p.classes, p.unseen_prob, keys=("doc_id",))
    return model_ops.classify_scores(scores, p.classes, p.tie_label, keys=("doc_id", "block_id"))


def sweep_cells(spark: SparkSession, data_dir: str, ns=SWEEP_LENGTHS, p: pl.ClassifierParams = pl.DEFAULT) -> DataFrame:
    """Zero-filled confusion cells for every block length, from one model and one tokenisation."""
    secs, model = _sections_and_model(spark, data_dir, p)
    preds = pl.sweep_predictions(secs, model_ops.model_by_term(model, p.classes), model_ops.unseen_scores(p.unseen_prob, p.classes), ns, p,
                                 pl.sweep_partitions(pl.files(spark, data_dir)))
    return ev.zero_filled(ev.confusion_counts(preds, keys=("n",)), ns, p.classes)


def block_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells at block lengths 3, 5, 10, 15, 20 and 25 from one trained model."""
    return sweep_cells(spark, data_dir)


def smoothed_model_evaluation(spark: SparkSession, data_dir: str, ns=SWEEP_LENGTHS, p: pl.ClassifierParams = pl.DEFAULT) -> DataFrame:
    """The same confusion cells with a Laplace estimator instead of the fixed floor for unseen terms."""
    secs = labelled_sections(spark, data_dir, p)
    by_term, unseen = model_ops.smoothed_by_term(pl.train_counts(secs, p), p.classes)
    preds = pl.sweep_predictions(secs, by_term, unseen, ns, p, pl.sweep_partitions(pl.files(spark, data_dir)))
    return ev.zero_filled(ev.confusion_counts(preds, keys=("n",)), ns, p.classes)


def evaluate_corpus_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, recall and precision per block length of the sweep."""
    cells = sweep_cells(spark, data_dir)
    names = tables.section_classes(spark, data_dir)
    m = ev.cell_metrics(cells, keys=("n",))
    return (m.join(names, "label", "left")
            .select("n", "label", "name", "accuracy", "recall", "precision"))


def two_class_boilerplate_eval(spark: SparkSession, data_dir: str, n: int = DEFAULT_N) -> DataFrame:
    """Boilerplate (header and footer pooled) against novel, trained and evaluated on two classes.

    Blocks are still cut within the original sections, so the original label
    stays part of the block key.
    """
    p = pl.DEFAULT.with_(classes=(0, 1), tie_label=0)
    secs = labelled_sections(spark, data_dir, p).withColumn("section", F.col("label"))
    secs = pl.remap_labels(secs, TWO_CLASS_MAPPING)
    model = pl.model(secs, p)
    keys = ("doc_id", "section", "label")
    test = pl.side(secs, "test", p).select(*keys, "text")
    arrays = token_ops.section_token_arrays(test, p.min_token_length)
    scores = model_ops.score_blocks(arrays, model, n, p.classes, p.unseen_prob, keys=keys)
    preds = model_ops.classify_scores(scores, p.classes, p.tie_label, keys=(*keys, "block_id"))
    return ev.zero_filled(ev.confusion_counts(preds).withColumn("n", F.lit(n)), [n], p.classes)
