-- Every month of every watched series that lies far from the months before it, within each market.
WITH suggestions AS (SELECT * FROM (${market_suggestions}) WHERE month IS NOT NULL),
monthly AS (
    SELECT market, 'overall' AS level, 'overall' AS dimension, month, ${measures} FROM suggestions GROUP BY ALL
    UNION ALL
    SELECT market, 'country', country, month, ${measures} FROM suggestions WHERE country IS NOT NULL GROUP BY ALL
),
series AS (
    SELECT market, level, dimension, metric, month, rate,
        month = max(month) OVER (PARTITION BY market, level, dimension) AS is_latest
    FROM monthly
    UNPIVOT (rate FOR metric IN (adherence_rate, acceptance_rate_total, no_action_rate, dismissal_rate_total))
    WHERE level = 'overall' OR metric <> 'dismissal_rate_total'
),
scored AS (
    SELECT market, level, dimension, metric, this.month, this.is_latest,
        this.rate AS current_value,
        avg(earlier.rate) AS reference_value,
        (this.rate - avg(earlier.rate)) / stddev_samp(earlier.rate) AS z
    FROM series this JOIN series earlier USING (market, level, dimension, metric)
    WHERE earlier.month < this.month
    GROUP BY market, level, dimension, metric, this.month, this.is_latest, this.rate
    HAVING count(DISTINCT earlier.rate) > 1
)
SELECT *, if(abs(z) >= 2 - 1e-9, 'critical', 'warning') AS severity, if(z > 0, 'spike', 'drop') AS direction
FROM scored
WHERE abs(z) >= 1.5 - 1e-9
