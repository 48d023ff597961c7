-- Non-blank export lines parsed into lengths; a valid line is digits, optionally '.0...', after trimming and dropping commas.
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
