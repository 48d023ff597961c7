-- Lower-cased current texts with every run of ASCII whitespace or punctuation but the apostrophe as one space.
WITH cur AS (
  SELECT doc_id, text FROM (
    SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY modified_at DESC, arrived_at DESC, path ASC) AS rn
    FROM (SELECT *, replace(replace(lower(path), 'hdfs://namenode.corpus.example:8020/archive/books/', ''), '.txt', '') AS doc_id
          FROM corpus_files)) WHERE rn = 1
)
SELECT doc_id, regexp_replace(lower(text), '[\x09-\x0d\x20-\x26\x28-\x2f\x3a-\x40\x5b-\x60\x7b-\x7e]+', ' ', 'g') AS text_norm
FROM cur
