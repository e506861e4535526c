SELECT * EXCLUDE (last_status_ts)
FROM (${described_snapshots})
QUALIFY row_number() OVER (PARTITION BY guid ORDER BY ${winner_first}) = 1 AND ${is_actionable}
