-- Each recorded run's accuracy against always guessing its largest actual class (ties to the smaller label).
WITH cells AS (SELECT DISTINCT ON (run_id, actual, predicted) * FROM recorded_matrices),
runs AS (SELECT run_id, max(ngram_length) AS ngram_length, sum(cnt) AS total,
                coalesce(sum(cnt) FILTER (WHERE actual = predicted), 0) AS diag FROM cells GROUP BY run_id),
rows_ AS (
  SELECT r.run_id, c.label, coalesce((SELECT sum(cnt) FROM cells x WHERE x.run_id = r.run_id AND x.actual = c.label), 0) AS row_sum
  FROM runs r CROSS JOIN section_classes c
),
best AS (
  SELECT run_id, label, row_sum, row_number() OVER (PARTITION BY run_id ORDER BY row_sum DESC, label ASC) AS rn FROM rows_
)
SELECT r.run_id, r.ngram_length, b.label AS majority_label,
       b.row_sum / nullif(r.total, 0) AS baseline_accuracy,
       r.diag / nullif(r.total, 0) AS model_accuracy,
       r.diag / nullif(r.total, 0) - b.row_sum / nullif(r.total, 0) AS lift
FROM runs r JOIN best b ON b.run_id = r.run_id AND b.rn = 1
