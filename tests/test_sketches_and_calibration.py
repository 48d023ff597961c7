"""Length quantiles of day ranges against exact ranks, and calibrated posteriors against plain Python."""

import datetime as dt
import math
import random
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from textsieve.operators import calibrate as cal
from textsieve.plans import classifier, sketches

from . import bruteforce as bf


def ranks_hold(rows, lengths, days):
    """Each answer is a length of its range, and its rank is within 1%."""
    assert {(r.day, r.q) for r in rows} == {(day, q) for day in lengths for q in sketches.QUANTILES}
    for r in rows:
        values = [n for day, own in lengths.items() if 0 <= (r.day - day).days < days for n in own]
        assert r.n_files == len(values) and r.n_words in values
        assert sum(v < r.n_words for v in values) <= (r.q + 0.01) * len(values)
        assert sum(v <= r.n_words for v in values) >= (r.q - 0.01) * len(values)


@pytest.mark.parametrize("name", ["odd", "sf0.1"])
def test_archive_lengths(spark, data_root, name):
    lengths = {}
    for r in pq.read_table(f"{data_root}/{name}/corpus_files.parquet").to_pylist():
        lengths.setdefault(r["arrived_at"].astimezone(dt.timezone.utc).date(), []).append(bf.word_count(r["text"]))
    ranks_hold(sketches.length_sketches_by_day(spark, f"{data_root}/{name}").collect(), lengths, 30)


def test_many_lengths(spark):
    choose, day = random.Random(1), dt.date(2024, 1, 1)
    lengths = {day + dt.timedelta(days=i): [int(choose.lognormvariate(4, 1)) for _ in range(4000)] for i in range(8)}
    rows = [("word " * n, dt.datetime(d.year, d.month, d.day, 12, tzinfo=dt.timezone.utc)) for d, own in lengths.items() for n in own]
    files = spark.createDataFrame(rows, "text string, arrived_at timestamp").repartition(9)
    counts = {d: [max(n, 1) for n in own] for d, own in lengths.items()}
    summaries = sketches.daily_sketches(files).cache()
    for days in (1, 3):
        ranks_hold(sketches.range_quantiles(summaries, days).collect(), counts, days)
    summaries.unpersist()


def isotonic(points):
    """max over starts of min over ends of the mean between them, for each point."""
    def mean(i, j):
        return sum(h for h, _ in points[i:j + 1]) / sum(n for _, n in points[i:j + 1])

    return [max(min(mean(i, j) for j in range(k, len(points))) for i in range(k + 1)) for k in range(len(points))]


def test_isotonic_fit(spark):
    choose = random.Random(8)
    for _ in range(5):
        points = [(choose.randint(0, n), n) for n in (choose.randint(1, 6) for _ in range(choose.randint(1, 12)))]
        rows = [(1, True, at / 1000, n, hits) for at, (hits, n) in enumerate(points)]
        counts = spark.createDataFrame(rows, "predicted int, fitting boolean, confidence double, n long, hits long").repartition(3)
        found = [r.probability for r in cal.fit_calibration(counts).orderBy("confidence").collect()]
        assert found == pytest.approx(isotonic(points))


@pytest.mark.parametrize("name", ["odd", "sf0.1"])
def test_errors(spark, data_root, name):
    data_dir = f"{data_root}/{name}"
    secs = bf.sections(pq.read_table(f"{data_dir}/corpus_files.parquet").to_pylist())
    model, sides = bf.train(secs), {(p, side): {} for p in range(3) for side in (True, False)}
    for d, parts in secs.items():
        for label, text in parts.items() if bf.is_test(d) else ():
            toks = bf.tokens(text)
            for at in range(0, len(toks) // 10 * 10, 10):
                ll = {c: sum(math.log(model[c].get(w, 1e-8)) for w in toks[at:at + 10]) for c in range(3)}
                p = bf.decide(ll, (0, 1, 2), 2)
                posterior = 1 / sum(math.exp(min(700, ll[c] - ll[p])) for c in range(3))
                cell = sides[p, bf.is_test(d, 0.5, 124)].setdefault(float(Decimal(repr(posterior)).quantize(Decimal("0.001"), ROUND_HALF_UP)), [0, 0])
                cell[0] += p == label
                cell[1] += 1
    for r in classifier.posterior_calibration(spark, data_dir).collect():
        fit, scored = sorted(sides[r.predicted, True].items()), sides[r.predicted, False]
        total = sum(n for _, n in scored.values())
        assert (r.n_fit, r.n_scored) == (sum(n for _, (_, n) in fit), total)
        values = list(zip((c for c, _ in fit), isotonic([cell for _, cell in fit])))
        error = lambda probability: sum(h * (1 - probability(c)) ** 2 + (n - h) * probability(c) ** 2 for c, (h, n) in scored.items()) / total
        assert r.raw_error == (pytest.approx(error(lambda c: c)) if total else None)
        assert r.calibrated_error == (pytest.approx(error(lambda c: max([v for v in values if v[0] <= c] or values[:1])[1])) if total and fit else None)
