"""Confusion matrices, report lines and metrics against published figures."""

import pytest

from textsieve.operators import evaluate as ev

# Published confusion matrices by block length: rows are actual header,
# novel, footer; columns the counts predicted as header, novel, footer.
PUBLISHED = {
    3: [[37914, 13034, 26953], [257540, 7929769, 32155], [18211, 1574, 243914]],
    5: [[24391, 7529, 14644], [65580, 4863228, 2672], [5999, 305, 151720]],
    10: [[11764, 3678, 7611], [7224, 2457937, 336], [2226, 34, 76523]],
    15: [[7678, 2447, 5101], [2114, 1641208, 185], [1229, 17, 51018]],
    20: [[5697, 1824, 3832], [951, 1231418, 137], [1023, 13, 38145]],
    25: [[4550, 1453, 3043], [554, 985255, 106], [864, 10, 30400]],
}
# Their accuracy, recall and precision (header, novel, footer), to 3 decimals.
EXPECTED = {
    3: (0.959, (0.487, 0.965, 0.925), (0.121, 0.998, 0.805)),
    5: (0.981, (0.524, 0.986, 0.960), (0.254, 0.998, 0.898)),
    10: (0.992, (0.510, 0.997, 0.971), (0.555, 0.998, 0.906)),
    15: (0.994, (0.504, 0.999, 0.976), (0.697, 0.999, 0.906)),
    20: (0.994, (0.502, 0.999, 0.974), (0.743, 0.999, 0.906)),
    25: (0.994, (0.503, 0.999, 0.972), (0.762, 0.999, 0.906)),
}


def cells_of(spark, matrices):
    rows = [(n, a, p, matrix[a][p]) for n, matrix in matrices.items() for a in range(3) for p in range(3)]
    return spark.createDataFrame(rows, "n int, actual int, predicted int, cnt long")


def test_published_metrics(spark):
    got = ev.cell_metrics(cells_of(spark, PUBLISHED), keys=("n",)).collect()
    by = {(r.n, r.label): r for r in got}
    for n, (acc, rec, prec) in EXPECTED.items():
        for c in range(3):
            assert by[(n, c)].accuracy == acc
            assert by[(n, c)].recall == rec[c]
            assert by[(n, c)].precision == prec[c]


def test_empty_row_and_column(spark):
    cells = spark.createDataFrame([(1, 1, 5), (1, 2, 1), (2, 2, 4)], "actual int, predicted int, cnt long")
    m = {r.label: r for r in ev.class_recall(cells).join(ev.class_precision(cells), "label").collect()}
    assert m[0].recall is None and m[0].precision is None
    assert m[1].recall == pytest.approx(0.833) and m[2].precision == pytest.approx(0.8)
    matrix = {r.actual: (r.c0, r.c1, r.c2) for r in ev.confusion_matrix(cells).collect()}
    assert matrix == {0: (0, 0, 0), 1: (0, 5, 1), 2: (0, 0, 4)}
    acc = ev.accuracy(cells, 7).collect()[0]
    assert acc.n == 7 and acc.accuracy == pytest.approx(0.9)


def test_no_blocks_gives_null_accuracy(spark):
    cells = spark.createDataFrame([], "actual int, predicted int, cnt long")
    assert ev.accuracy(cells, 3).collect()[0].accuracy is None


def test_report_lines(spark):
    cells = cells_of(spark, {10: PUBLISHED[10]}).drop("n")
    lines = [r.line for r in ev.confusion_report_lines(ev.confusion_matrix(cells), 10).orderBy("line_no").collect()]
    assert lines == ["n-gram length: 10", "     0     1     2", "0: 11764 3678 7611", "1: 7224 2457937 336",
                     "2: 2226 34 76523"]


def test_metrics_summary_names(spark):
    cells = cells_of(spark, {10: PUBLISHED[10]}).drop("n")
    names = spark.createDataFrame([(0, "header"), (1, "novel"), (2, "footer")], "label int, name string")
    got = {r.name: r for r in ev.metrics_summary(cells, names).collect()}
    assert got["header"].recall == 0.51 and got["footer"].precision == 0.906 and got["novel"].accuracy == 0.992
