WITH ${first_quarter_snapshots}
FROM (
    WITH suggestion_snapshots AS (
        SELECT * EXCLUDE (last_status_ts) FROM (${dedup_latest_snapshot}) WHERE split_part(prod_name, '_', 1) = 'GB'
    )
    SELECT 'GB' AS market, * FROM (${kpi_suite})
)
