WITH suggestions AS (${market_suggestions}),
rates AS (
    SELECT market, 'country' AS level, country AS dimension, ${measures} FROM suggestions GROUP BY ALL
    UNION ALL
    SELECT market, 'brand', medicine, ${measures} FROM suggestions GROUP BY ALL
)
SELECT market, level, dimension, metric, current_value, reference_value, severity, direction,
    printf(
        '%s for %s: %.1f%% %s threshold of %.1f%%', metric, dimension, current_value * 100,
        if(direction = 'drop', 'is below the minimum', 'exceeds the maximum'), reference_value * 100
    ) AS explanation
FROM (${broken_bounds})
WHERE dimension IS NOT NULL
