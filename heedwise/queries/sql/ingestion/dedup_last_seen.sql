SELECT * EXCLUDE (moments, numbers, flags, last_status_ts),
    count(*) OVER (PARTITION BY guid) AS snapshots,
    row_number() OVER (PARTITION BY guid ORDER BY ${winner_first}) > 1 AS differs_from_latest
FROM (SELECT DISTINCT * FROM (${parsed_snapshots}))
QUALIFY row_number() OVER (PARTITION BY guid ORDER BY generated_date DESC, source_file DESC, row_no DESC) = 1
