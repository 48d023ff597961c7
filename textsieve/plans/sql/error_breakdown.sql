-- Errors of every recorded run, and the share that are header-footer confusions.
WITH cells AS (SELECT DISTINCT ON (run_id, actual, predicted) * FROM recorded_matrices),
s AS (
  SELECT run_id, max(ngram_length) AS ngram_length,
         CAST(coalesce(sum(cnt) FILTER (WHERE actual <> predicted), 0) AS BIGINT) AS errors,
         CAST(coalesce(sum(cnt) FILTER (WHERE (actual = 0 AND predicted = 2) OR (actual = 2 AND predicted = 0)), 0) AS BIGINT) AS header_footer
  FROM cells GROUP BY run_id
)
SELECT run_id, ngram_length, errors, header_footer, errors - header_footer AS novel_involved,
       header_footer / nullif(errors, 0) AS share_header_footer
FROM s
