WITH loaded AS (${described_snapshots}),
winners AS (FROM loaded QUALIFY row_number() OVER (PARTITION BY guid ORDER BY ${winner_first}) = 1),
kept AS (FROM winners WHERE ${is_actionable}),
steps AS (
    SELECT
        (SELECT count(*) FROM loaded) AS loaded,
        (SELECT count(*) FROM loaded) - (SELECT count(*) FROM winners) AS duplicates_removed,
        (SELECT count(*) FROM winners) AS deduplicated,
        (SELECT count(*) FROM winners) - count(*) AS not_actionable,
        count(*) AS kept,
        count(dismissal_reason_clean) AS with_reason
    FROM kept
),
dates AS (SELECT count(COLUMNS('^(sugg_.*|dismissal|response)_date')) FROM loaded)
SELECT 'file_rows' AS check_name, generated_date || '/' || source_file AS item, count(*) AS row_count
FROM loaded GROUP BY ALL
UNION ALL SELECT 'dates_parsed', * FROM (UNPIVOT dates ON COLUMNS(*))
UNION ALL SELECT 'suggestion_type', suggestion_type, count(*)
    FROM winners WHERE suggestion_type IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'country', country, count(*) FROM kept WHERE country IS NOT NULL GROUP BY ALL
UNION ALL SELECT 'rows', * FROM (UNPIVOT steps ON COLUMNS(*))
