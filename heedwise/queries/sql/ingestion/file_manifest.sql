SELECT object_key, file_name, size_bytes, modified_at,
    len(string_split(object_key, '/')) = 2 AS top_level,
    row_number() OVER (ORDER BY file_name, object_key) AS load_order
FROM (SELECT *, string_split(object_key, '/')[-1] AS file_name FROM store_objects)
WHERE starts_with(object_key, 'landing/') AND file_name GLOB 'REPORTING_EXTRACT_*.txt'
