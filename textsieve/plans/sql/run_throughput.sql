-- Blocks and tokens per second of wall time for successful runs with transcribed cells.
WITH runs AS (SELECT DISTINCT ON (run_id) * FROM job_runs),
cells AS (SELECT DISTINCT ON (run_id, actual, predicted) * FROM recorded_matrices),
b AS (SELECT run_id, max(ngram_length) AS ngram_length, CAST(sum(cnt) AS BIGINT) AS blocks FROM cells GROUP BY run_id),
j AS (
  SELECT r.run_id, b.ngram_length, (epoch_us(finished_at) - epoch_us(submitted_at)) / 1e6 AS wall_seconds, b.blocks
  FROM runs r JOIN b USING (run_id)
  WHERE r.exit_code = 0 AND r.finished_at IS NOT NULL
)
SELECT run_id, ngram_length, wall_seconds, blocks,
       CASE WHEN wall_seconds > 0 THEN blocks / wall_seconds END AS blocks_per_second,
       CASE WHEN wall_seconds > 0 THEN blocks * ngram_length / wall_seconds END AS tokens_per_second
FROM j
