-- Rows that arrived more than 30 days after their modification.
SELECT path,
       replace(replace(lower(path), 'hdfs://namenode.corpus.example:8020/archive/books/', ''), '.txt', '') AS doc_id,
       modified_at, arrived_at,
       (epoch_us(arrived_at) - epoch_us(modified_at)) / 86400000000.0 AS delay_days
FROM corpus_files
WHERE (epoch_us(arrived_at) - epoch_us(modified_at)) > 30 * 86400000000
