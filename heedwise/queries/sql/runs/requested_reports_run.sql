WITH requests AS (
    SELECT request_id, market, status, start_date, end_date
    FROM (${validate_report_requests}) JOIN report_requests USING (request_id)
),
winners AS (
    FROM (SELECT DISTINCT start_date, end_date FROM requests WHERE status = 'ok')
    JOIN (${described_snapshots}) ON generated_date::VARCHAR BETWEEN start_date AND end_date
    QUALIFY row_number() OVER (PARTITION BY start_date, end_date, guid ORDER BY ${winner_first}) = 1
),
answers AS (
    SELECT request_id, ${measures}
    FROM requests JOIN winners USING (start_date, end_date)
    WHERE ${is_actionable} AND market IN (country, 'ALL_MARKETS')
    GROUP BY request_id
)
SELECT request_id, market, if(status = 'ok' AND total_suggestions IS NULL, 'no_data', status) AS status,
    answers.* EXCLUDE (request_id)
FROM requests LEFT JOIN answers USING (request_id)
