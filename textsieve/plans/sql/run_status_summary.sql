-- Runs per UTC month by outcome, and how many have transcribed cells.
WITH runs AS (SELECT DISTINCT ON (run_id) * FROM job_runs),
rec AS (SELECT DISTINCT run_id FROM recorded_matrices)
SELECT CAST(date_trunc('month', timezone('UTC', r.submitted_at)) AS DATE) AS month,
       count(*) AS n_runs,
       count(*) FILTER (WHERE exit_code = 0) AS n_ok,
       count(*) FILTER (WHERE exit_code = 1) AS n_failed,
       count(*) FILTER (WHERE exit_code = 137) AS n_killed,
       count(*) FILTER (WHERE exit_code IS NULL) AS n_unknown,
       count(rec.run_id) AS n_recorded
FROM runs r LEFT JOIN rec USING (run_id)
GROUP BY 1
