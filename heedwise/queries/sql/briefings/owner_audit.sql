WITH owners AS (${owners})
SELECT country_code,
    CASE WHEN count(*) > 1 THEN 'duplicate' WHEN bool_and(is_resolved) THEN 'resolved' ELSE 'unresolved' END AS status,
    count(*) AS entries, count(*) FILTER (is_resolved) AS resolved_entries,
    min(line_no) AS first_line, max(line_no) AS last_line
FROM owners
GROUP BY country_code
UNION ALL
SELECT NULL, 'empty_directory', 0, 0, NULL, NULL WHERE NOT EXISTS (FROM owners)
