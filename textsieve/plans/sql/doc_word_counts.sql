-- Words of each current document's raw text: word-character runs, plus one for a leading non-word character.
WITH cur AS (
  SELECT doc_id, text FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY modified_at DESC, arrived_at DESC, path ASC) AS rn
    FROM (SELECT *, replace(replace(lower(path), 'hdfs://namenode.corpus.example:8020/archive/books/', ''), '.txt', '') AS doc_id
          FROM corpus_files)) WHERE rn = 1
), runs AS (
  SELECT doc_id, text, len(regexp_extract_all(text, '[A-Za-z0-9_]+')) AS r FROM cur
)
SELECT doc_id,
       CAST(CASE WHEN length(text) = 0 THEN 1
                 ELSE r + CASE WHEN r > 0 AND regexp_matches(text, '^[^A-Za-z0-9_]') THEN 1 ELSE 0 END END AS BIGINT) AS n_words
FROM runs
