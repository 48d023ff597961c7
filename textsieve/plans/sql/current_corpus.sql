-- One current version per document id: latest modified_at, then arrived_at, then smallest path.
WITH f AS (
  SELECT *, replace(replace(lower(path), 'hdfs://namenode.corpus.example:8020/archive/books/', ''), '.txt', '') AS doc_id
  FROM corpus_files
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY doc_id ORDER BY modified_at DESC, arrived_at DESC, path ASC) AS rn,
         count(*) OVER (PARTITION BY doc_id) AS n_files
  FROM f
)
SELECT doc_id, path, text, modified_at, arrived_at, n_files FROM ranked WHERE rn = 1
