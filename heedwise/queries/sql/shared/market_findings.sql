SELECT market,
    row_number() OVER (
        PARTITION BY market
        ORDER BY severity, metric, dimension, method DESC, list_position(['overall', 'country', 'brand'], level)
    )::INT AS position,
    severity, metric, dimension, level, method,
    round_even(round(current_value * 10000, 9), 0) / 10000 AS current_value,
    round_even(round(reference_value * 10000, 9), 0) / 10000 AS reference_value,
    direction, explanation
FROM (
    SELECT *, 'zscore' AS method FROM (${market_trend_findings})
    UNION ALL BY NAME
    SELECT *, 'threshold' AS method FROM (${market_bound_findings})
)
