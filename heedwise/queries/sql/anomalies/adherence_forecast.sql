-- A regression over single suggestions weights each month by its volume.
WITH fitted AS (
    SELECT country, medicine, count(DISTINCT month)::INT AS months,
        strftime(date_trunc('month', max(sugg_posted_date)) + INTERVAL 1 MONTH, '%Y-%m') AS forecast_month,
        regr_slope(is_adhered, month_no) AS slope,
        avg(is_adhered) + slope * (max(month_no) - avg(month_no)) AS latest
    FROM (SELECT *, date_diff('month', DATE '2025-01-01', sugg_posted_date) AS month_no FROM (${suggestions}))
    WHERE country IS NOT NULL AND medicine IS NOT NULL AND month IS NOT NULL
    GROUP BY country, medicine
)
SELECT country, medicine, months, forecast_month,
    if(latest < 1e-9, 0, least(latest, 1)) AS fitted_rate,
    if(latest + slope < 1e-9, 0, least(latest + slope, 1)) AS forecast_rate
FROM fitted
WHERE months >= 3
