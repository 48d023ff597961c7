-- Metrics of each block length over the pooled cells of all its recorded runs.
WITH cells AS (SELECT DISTINCT ON (run_id, actual, predicted) * FROM recorded_matrices),
lens AS (SELECT ngram_length, count(DISTINCT run_id) AS n_runs FROM cells GROUP BY ngram_length),
s AS (
  SELECT l.ngram_length, l.n_runs, c.label, c.name,
         (SELECT sum(cnt) FROM cells x WHERE x.ngram_length = l.ngram_length) AS total,
         (SELECT sum(cnt) FROM cells x WHERE x.ngram_length = l.ngram_length AND x.actual = x.predicted) AS diag,
         (SELECT sum(cnt) FROM cells x WHERE x.ngram_length = l.ngram_length AND x.actual = c.label) AS row_sum,
         (SELECT sum(cnt) FROM cells x WHERE x.ngram_length = l.ngram_length AND x.predicted = c.label) AS col_sum,
         (SELECT sum(cnt) FROM cells x WHERE x.ngram_length = l.ngram_length AND x.actual = c.label AND x.predicted = c.label) AS cell
  FROM lens l CROSS JOIN section_classes c
)
SELECT ngram_length, label, name, n_runs,
       round(coalesce(diag, 0) / nullif(coalesce(total, 0), 0), 3) AS accuracy,
       round(coalesce(cell, 0) / nullif(coalesce(row_sum, 0), 0), 3) AS recall,
       round(coalesce(cell, 0) / nullif(coalesce(col_sum, 0), 0), 3) AS precision
FROM s
