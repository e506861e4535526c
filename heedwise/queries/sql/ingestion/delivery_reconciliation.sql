WITH listed AS (
    SELECT object_key, size_bytes FROM (${file_manifest})
    UNION ALL SELECT object_key, size_bytes FROM store_objects WHERE object_key GLOB 'lake/generated_date=*/*.parquet'
),
loaded AS (
    SELECT 'landing/' || file_name AS object_key, loaded_lines AS found, 0 AS again FROM (${extract_load_audit})
    UNION ALL
    SELECT 'lake/generated_date=' || generated_date || '/' || source_file,
        count(DISTINCT row_no), count(*) - count(DISTINCT row_no)
    FROM suggestion_snapshots
    GROUP BY generated_date, source_file
)
SELECT object_key, split_part(object_key, '/', 1) AS area, size_bytes,
    coalesce(found, 0) AS records, coalesce(again, 0) AS redelivered,
    CASE
        WHEN size_bytes IS NULL THEN 'unlisted'
        WHEN size_bytes = 0 THEN 'empty_file'
        WHEN found IS NULL THEN 'not_loaded'
        WHEN found = 0 THEN 'no_records'
        ELSE 'ok'
    END AS status
FROM listed FULL JOIN loaded USING (object_key)
