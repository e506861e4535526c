SELECT * EXCLUDE (moments, numbers, flags)
FROM (${parsed_snapshots})
QUALIFY row_number() OVER (PARTITION BY guid ORDER BY ${winner_first}) = 1
