-- 500 equal-width bins of the valid exported lengths over five ranges; the maximum falls in the last bin.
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
), v AS (
  SELECT n_words AS v FROM parsed WHERE valid
), tagged AS (
  SELECT 'all' AS range_name, v FROM v
  UNION ALL SELECT 'over_500', v FROM v WHERE v > 500
  UNION ALL SELECT 'upto_25000', v FROM v WHERE v <= 25000
  UNION ALL SELECT 'over_150000_upto_1000000', v FROM v WHERE v > 150000 AND v <= 1000000
  UNION ALL SELECT 'upto_20000', v FROM v WHERE v <= 20000
), bounds AS (
  SELECT range_name, min(v) AS lo, max(v) AS hi FROM tagged GROUP BY range_name
), binned AS (
  SELECT t.range_name, b.lo, b.hi,
         CASE WHEN b.hi = b.lo THEN 0 ELSE least(499, CAST(floor((t.v - b.lo) * 500.0 / (b.hi - b.lo)) AS INTEGER)) END AS bin
  FROM tagged t JOIN bounds b USING (range_name)
)
SELECT range_name, bin, lo + bin * (hi - lo) / 500.0 AS bin_lo, count(*) AS cnt
FROM binned GROUP BY range_name, bin, lo, hi
