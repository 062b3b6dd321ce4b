WITH lake AS (
  SELECT count(*) AS file_count,
         round_even(coalesce(sum(length), 0) / 1048576.0, 2)::DECIMAL(18,2) AS data_size_mb,
         count(*) FILTER (WHERE starts_with(path, 'datalake/field_media/')) AS field_media_files,
         round_even(coalesce(sum(length) FILTER (WHERE starts_with(path, 'datalake/field_media/')), 0) / 1048576.0, 2)::DECIMAL(18,2)
           AS field_media_size_mb
  FROM stored_files WHERE store = 'lake'
)
SELECT * FROM lake
