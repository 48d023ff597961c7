"""The flat-prior naive Bayes word model: training, lookup, scoring, decision.

Training is a partial-plus-final hash aggregate of (label, term).  For
scoring, the model is pivoted to one row per term with one log-probability
column per class.  Each distinct term of a section meets the model once, with
the positions where it stands, so a common word costs a row per section and
not per occurrence.  The join is left to the planner: with adaptive execution
it becomes a broadcast only when the measured vocabulary is small.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from textsieve.operators import tokens as token_ops
from textsieve.operators.segmentation import CLASS_LABELS

# Probability given to a term that a class never saw in training.
UNSEEN_PROB = 1e-8
# Two log-likelihoods closer than this are a tie.
TIE_TOLERANCE = 1e-9


def classes_frame(spark, classes=CLASS_LABELS) -> DataFrame:
    return spark.createDataFrame([(int(c),) for c in classes], "label int")


def class_term_counts(train_tokens: DataFrame) -> DataFrame:
    """Occurrences of every term in each class's training tokens."""
    return train_tokens.groupBy("label", "term").agg(F.count(F.lit(1)).alias("cnt"))


def class_token_totals(counts: DataFrame, classes=CLASS_LABELS) -> DataFrame:
    """Total training tokens per class, 0 for a class without tokens."""
    totals = counts.groupBy("label").agg(F.sum("cnt").alias("total"))
    grid = classes_frame(counts.sparkSession, classes)
    return (grid.join(totals, "label", "left")
            .select("label", F.coalesce(F.col("total"), F.lit(0)).cast("long").alias("total")))


def train_model(counts: DataFrame, totals: DataFrame) -> DataFrame:
    """P(term | class) = cnt / total of the class, unsmoothed.

    ``totals`` has one row per class, a size fixed by the class list, so it
    is broadcast.
    """
    return (counts.join(F.broadcast(totals), "label")
            .select("label", "term", "cnt",
                    (F.col("cnt").cast("double") / F.col("total").cast("double")).alias("prob")))


def model_by_term(model: DataFrame, classes=CLASS_LABELS, value: str = "log") -> DataFrame:
    """One row per term with ``lp_<c>`` (ln prob, or prob when value='prob') per class, null when unseen."""
    def val(c):
        v = F.ln("prob") if value == "log" else F.col("prob")
        return F.max(F.when(F.col("label") == c, v)).alias(f"lp_{c}")
    return model.groupBy("term").agg(*[val(c) for c in classes])


def smoothed_by_term(counts: DataFrame, classes=CLASS_LABELS) -> tuple[DataFrame, list[Column]]:
    """Scores with a Laplace estimator: those of the terms that training saw, and those of all others.

    P(term | class) = (count + 1) / (class total + V), where V is the number of
    distinct terms of all classes together.  Null for all without training text.
    """
    by_term = counts.groupBy("term").agg(*[F.coalesce(F.sum(F.when(F.col("label") == c, F.col("cnt"))), F.lit(0)).alias(f"n_{c}") for c in classes])
    sizes = by_term.agg(F.struct(F.count(F.lit(1)).alias("terms"), *[F.sum(f"n_{c}").alias(f"n_{c}") for c in classes]).alias("sizes")).scalar()

    def score(c: int, cnt: Column) -> Column:
        return F.ln(F.try_divide(cnt + F.lit(1.0), sizes[f"n_{c}"] + sizes["terms"]))

    return by_term.select("term", *[score(c, F.col(f"n_{c}")).alias(f"lp_{c}") for c in classes]), [score(c, F.lit(0)) for c in classes]


def unseen_scores(prob: float = UNSEEN_PROB, classes=CLASS_LABELS) -> list[Column]:
    """The log-probability of a term that a class never saw, for each class."""
    return [F.lit(math.log(prob)) for _ in classes]


def score_tokens(arrays: DataFrame, by_term: DataFrame, unseen: list[Column], classes=CLASS_LABELS,
                 keys=("doc_id", "label"), partitions: int | None = None) -> DataFrame:
    """Every token of the sections with its score ``lp_<c>`` in each class: keys, n_tokens, pos, term, scores.

    ``by_term`` has the scores of the terms that training saw, ``unseen``
    those of all others.  The tokens of a section end up in one partition, so
    sums over its blocks, of any length, need no further shuffle.  Sections are
    dealt over ``partitions``, by default all shuffle partitions of the session:
    their rows are small until the positions are listed one by one, so adaptive
    execution would merge partitions that then outgrow a task's memory.
    """
    partitions = partitions or int(arrays.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    scored = token_ops.term_positions(arrays, keys).join(by_term, "term", "left").repartition(partitions, *keys)
    lps = [F.coalesce(F.col(f"lp_{c}"), other).alias(f"lp_{c}") for c, other in zip(classes, unseen)]
    return scored.select(*keys, "n_tokens", F.explode("positions").alias("pos"), "term", *lps)


def in_blocks(scored: DataFrame, n: Column) -> DataFrame:
    """Tokens that fall in a complete block of ``n``, with its ``block_id``."""
    complete = F.col("pos") < F.col("n_tokens") - F.col("n_tokens") % n
    return scored.filter(complete).withColumn("block_id", (F.col("pos") / n).cast("int"))


def sum_blocks(scored: DataFrame, n: Column, classes=CLASS_LABELS, keys=("doc_id", "label")) -> DataFrame:
    """Log-likelihood ``ll_<c>`` of every block under every class: sums of logs, which never underflow."""
    return in_blocks(scored, n).groupBy(*keys, "block_id").agg(*[F.sum(f"lp_{c}").alias(f"ll_{c}") for c in classes])


def score_blocks(arrays: DataFrame, model: DataFrame, n: int, classes=CLASS_LABELS,
                 unseen_prob: float = UNSEEN_PROB, keys=("doc_id", "label")) -> DataFrame:
    """Log-likelihood ``ll_<c>`` of every disjoint block of ``n`` tokens under every class."""
    scored = score_tokens(arrays, model_by_term(model, classes), unseen_scores(unseen_prob, classes), classes, keys)
    return sum_blocks(scored, F.lit(n), classes, keys)


def term_probability(arrays: DataFrame, model: DataFrame, n: int, classes=CLASS_LABELS,
                     unseen_prob: float = UNSEEN_PROB, keys=("doc_id", "label")) -> DataFrame:
    """Count of every term of every block, and its probability under each class, ``unseen_prob`` when unseen."""
    found = token_ops.term_positions(arrays, keys).join(model_by_term(model, classes, value="prob"), "term", "left")
    probs = F.array(*[F.struct(F.lit(c).alias("cls"), F.coalesce(F.col(f"lp_{c}"), F.lit(unseen_prob)).alias("prob")) for c in classes])
    counted = token_ops.counts_by_block(found.select(*keys, "n_tokens", "term", "positions", probs.alias("probs")), n, [*keys, "term", "probs"])
    return counted.select(*keys, "block_id", "term", "cnt", F.explode("probs").alias("p")).select(*keys, "block_id", "term", "p.cls", "cnt", "p.prob")


def decide(classes=CLASS_LABELS, tie_label: int | None = None, tolerance: float = TIE_TOLERANCE) -> F.Column:
    """The class whose score beats every other by more than ``tolerance``, else ``tie_label``."""
    tie = classes[-1] if tie_label is None else tie_label
    expr = F.lit(int(tie))
    for c in classes:
        wins = None
        for j in classes:
            if j == c:
                continue
            cond = (F.col(f"ll_{c}") - F.col(f"ll_{j}")) > F.lit(tolerance)
            wins = cond if wins is None else (wins & cond)
        expr = F.when(wins, F.lit(int(c))).otherwise(expr)
    return expr.cast("int")


def classify_scores(scores: DataFrame, classes=CLASS_LABELS, tie_label: int | None = None,
                    keys=("doc_id", "label", "block_id")) -> DataFrame:
    return scores.select(*keys, decide(classes, tie_label).alias("predicted"))


def block_likelihood(scores: DataFrame, classes=CLASS_LABELS, keys=("doc_id", "label", "block_id")) -> DataFrame:
    """Long form of the scores: one row per block and class."""
    per_cls = F.explode(F.array(*[
        F.struct(F.lit(c).alias("cls"), F.col(f"ll_{c}").alias("log_likelihood")) for c in classes]))
    return (scores.select(*keys, per_cls.alias("s"))
            .select(*keys, F.col("s.cls").alias("cls"), F.col("s.log_likelihood").alias("log_likelihood")))


def block_posterior(scores: DataFrame, classes=CLASS_LABELS, keys=("doc_id", "label", "block_id")) -> DataFrame:
    """Posterior of every class under equal priors, computed from score differences.

    posterior(c) = 1 / sum_j exp(ll_j - ll_c); it stays defined when every
    likelihood underflows, and the posteriors of a block sum to 1.
    """
    def post(c):
        denom = None
        for j in classes:
            term = F.exp(F.col(f"ll_{j}") - F.col(f"ll_{c}"))
            denom = term if denom is None else denom + term
        return F.lit(1.0) / denom
    per_cls = F.explode(F.array(*[
        F.struct(F.lit(c).alias("cls"), post(c).alias("posterior")) for c in classes]))
    return (scores.select(*keys, per_cls.alias("s"))
            .select(*keys, F.col("s.cls").alias("cls"), F.col("s.posterior").alias("posterior")))


def top_class_terms(model: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent training terms of each class (ties by term).

    The rank filter lets the planner keep only the top k rows per class in
    each map task before the shuffle, so no task sorts a whole vocabulary.
    """
    w = Window.partitionBy("label").orderBy(F.col("cnt").desc(), F.col("term").asc())
    return (model.withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= k)
            .select("label", F.col("rank").cast("int").alias("rank"), "term", "cnt", "prob"))


def approx_distinct_terms(train_tokens: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of each class's vocabulary, with the exact token count."""
    return train_tokens.groupBy("label").agg(
        F.approx_count_distinct("term", rsd).cast("double").alias("approx_terms"),
        F.count(F.lit(1)).alias("n_tokens"))
