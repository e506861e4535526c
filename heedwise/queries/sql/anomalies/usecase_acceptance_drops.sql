WITH series AS (
    SELECT country, medicine, usecase, month, count(*) AS suggestions, sum(is_accepted) / count(*) AS rate
    FROM (${suggestions})
    WHERE month IS NOT NULL
    GROUP BY ALL
),
latest AS (FROM series QUALIFY month = max(month) OVER (PARTITION BY country, medicine, usecase))
SELECT country, medicine, usecase, latest.month, latest.suggestions,
    count(*)::INT AS history_months,
    latest.rate AS current_value,
    avg(series.rate) AS reference_value,
    (latest.rate - avg(series.rate)) / stddev_samp(series.rate) AS z,
    if(z <= -2 + 1e-9, 'critical', 'warning') AS severity
FROM latest JOIN series USING (country, medicine, usecase)
WHERE series.month < latest.month
GROUP BY country, medicine, usecase, latest.month, latest.suggestions, latest.rate
HAVING count(DISTINCT series.rate) > 1 AND z <= -1.5 + 1e-9
