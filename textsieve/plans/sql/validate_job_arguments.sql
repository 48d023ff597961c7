-- Each run's command line parsed: glob, folder, file count and block length, with the first problem found.
WITH runs AS (SELECT DISTINCT ON (run_id) * FROM job_runs), parsed AS (
  SELECT run_id,
         CASE WHEN len(args) >= 1 THEN args[1] END AS input_glob,
         CASE WHEN len(args) >= 2 THEN args[2] END AS output_dir,
         CASE WHEN len(args) >= 3 AND regexp_full_match(args[3], '[+-]?[0-9]+') THEN TRY_CAST(args[3] AS INTEGER) END AS num_output_files,
         CASE WHEN len(args) >= 4 AND regexp_full_match(args[4], '[+-]?[0-9]+') THEN TRY_CAST(args[4] AS INTEGER) END AS ngram_length,
         len(args) AS n
  FROM runs
), checked AS (
  SELECT *, CASE WHEN n < 4 THEN 'usage'
                 WHEN num_output_files IS NULL OR num_output_files < 1 THEN 'bad_num_output_files'
                 WHEN ngram_length IS NULL OR ngram_length < 1 THEN 'bad_ngram_length' END AS error
  FROM parsed
)
SELECT run_id, input_glob, output_dir, num_output_files, ngram_length, error IS NULL AS valid, error FROM checked
