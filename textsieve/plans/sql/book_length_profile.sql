-- Exported lengths: how many, in the band, above 500 words, mean pages of 30,000 to 150,000 words, rejects.
WITH parsed AS (
WITH t AS (
  SELECT export_id, line_no,
         regexp_replace(raw, '^[\x09-\x0d\x20]+|[\x09-\x0d\x20]+$', '', 'g') AS t
  FROM length_exports
), c AS (
  SELECT export_id, line_no, replace(t, ',', '') AS c FROM t WHERE t IS NOT NULL AND length(t) > 0
)
SELECT export_id, line_no,
       CASE WHEN regexp_full_match(c, '[0-9]+(\.0+)?') THEN TRY_CAST(regexp_extract(c, '^([0-9]+)', 1) AS BIGINT) END AS n_words,
       regexp_full_match(c, '[0-9]+(\.0+)?') AS valid
FROM c
)
SELECT count(*) FILTER (WHERE valid) AS n_books,
       count(*) FILTER (WHERE valid AND n_words BETWEEN 17500 AND 300000) AS n_in_band,
       count(*) FILTER (WHERE valid AND n_words > 500) AS n_over_500,
       avg(n_words) FILTER (WHERE valid AND n_words BETWEEN 30000 AND 150000) / 300.0 AS mean_pages,
       count(*) FILTER (WHERE NOT valid) AS n_rejected
FROM parsed
