-- Document id of every file row: lower-cased path without the archive prefix and without any '.txt'.
SELECT path,
       replace(replace(lower(path), 'hdfs://namenode.corpus.example:8020/archive/books/', ''), '.txt', '') AS doc_id
FROM corpus_files
