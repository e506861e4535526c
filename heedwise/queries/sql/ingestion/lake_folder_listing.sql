SELECT regexp_extract(object_key, '^lake/generated_date=([^/]*)/', 1) AS folder_date,
    count(*) FILTER (is_data) AS data_files,
    coalesce(sum(size_bytes) FILTER (is_data), 0)::BIGINT AS data_bytes,
    max(modified_at) FILTER (is_data) AS last_modified,
    count(*) FILTER (NOT is_data) AS other_objects
FROM (SELECT *, ends_with(object_key, '.parquet') AS is_data FROM store_objects)
WHERE folder_date BETWEEN '2025-01-01' AND '2025-12-31'
GROUP BY ALL
