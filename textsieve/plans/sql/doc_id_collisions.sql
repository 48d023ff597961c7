-- Ids reached by two or more distinct paths, one row per (doc_id, path).
WITH f AS (
  SELECT path, replace(replace(lower(path), 'hdfs://namenode.corpus.example:8020/archive/books/', ''), '.txt', '') AS doc_id
  FROM corpus_files
), per_path AS (
  SELECT doc_id, path, count(*) AS n_rows FROM f GROUP BY doc_id, path
), per_id AS (
  SELECT doc_id, count(*) AS n_paths FROM per_path GROUP BY doc_id HAVING count(*) >= 2
)
SELECT p.doc_id, p.path, i.n_paths, p.n_rows FROM per_path p JOIN per_id i USING (doc_id)
