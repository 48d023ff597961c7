-- Every raw row with its doc id and the first failing check (null when valid).
WITH f AS (
  SELECT *, replace(replace(lower(path), 'hdfs://namenode.corpus.example:8020/archive/books/', ''), '.txt', '') AS doc_id
  FROM corpus_files
)
SELECT path, modified_at, arrived_at, doc_id,
       CASE WHEN length(text) = 0 THEN 'empty_text'
            WHEN size_bytes <> octet_length(encode(text)) THEN 'size_mismatch'
            WHEN doc_id = '' THEN 'empty_doc_id' END AS reason
FROM f
