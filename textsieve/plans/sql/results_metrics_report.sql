-- Accuracy, recall and precision of every recorded run per class, rounded to 3 decimals, null on a zero denominator.
WITH cells AS (SELECT DISTINCT ON (run_id, actual, predicted) * FROM recorded_matrices),
runs AS (SELECT run_id, max(ngram_length) AS ngram_length FROM cells GROUP BY run_id),
s AS (
  SELECT r.run_id, r.ngram_length, c.label, c.name,
         (SELECT sum(cnt) FROM cells x WHERE x.run_id = r.run_id) AS total,
         (SELECT sum(cnt) FROM cells x WHERE x.run_id = r.run_id AND x.actual = x.predicted) AS diag,
         (SELECT sum(cnt) FROM cells x WHERE x.run_id = r.run_id AND x.actual = c.label) AS row_sum,
         (SELECT sum(cnt) FROM cells x WHERE x.run_id = r.run_id AND x.predicted = c.label) AS col_sum,
         (SELECT sum(cnt) FROM cells x WHERE x.run_id = r.run_id AND x.actual = c.label AND x.predicted = c.label) AS cell
  FROM runs r CROSS JOIN section_classes c
)
SELECT run_id, ngram_length, label, name,
       round(coalesce(diag, 0) / nullif(coalesce(total, 0), 0), 3) AS accuracy,
       round(coalesce(cell, 0) / nullif(coalesce(row_sum, 0), 0), 3) AS recall,
       round(coalesce(cell, 0) / nullif(coalesce(col_sum, 0), 0), 3) AS precision
FROM s
