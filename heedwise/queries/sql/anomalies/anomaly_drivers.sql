WITH behind AS MATERIALIZED (
    SELECT level, dimension, metric, finding.month AS latest, direction, reference_value, medicine, usecase, s.month,
        CASE metric
            WHEN 'adherence_rate' THEN is_adhered
            WHEN 'acceptance_rate_total' THEN is_accepted
            WHEN 'dismissal_rate_total' THEN is_dismissed
            ELSE is_ignored
        END AS counted,
        count(*) OVER (PARTITION BY level, dimension, metric, s.month) AS month_rows,
        count(DISTINCT s.month) OVER (PARTITION BY level, dimension, metric) - 1 AS earlier_months
    FROM (${anomaly_zscore}) finding
    JOIN (${suggestions}) s ON s.month IS NOT NULL AND (level = 'overall' OR country = dimension)
),
cells AS (
    SELECT level, dimension, metric, medicine, usecase, latest, direction, reference_value,
        sum(if(month = latest, 1 / month_rows, 0)) AS share,
        sum(if(month < latest, 1 / month_rows, 0)) / max(earlier_months) AS reference_share,
        avg(counted) FILTER (month = latest) AS rate,
        sum(counted / month_rows) FILTER (month < latest) / sum(1 / month_rows) FILTER (month < latest) AS reference_rate
    FROM behind
    GROUP BY ALL
),
effects AS MATERIALIZED (
    SELECT * EXCLUDE (reference_value) RENAME (latest AS month),
        share * (coalesce(rate, reference_rate) - coalesce(reference_rate, rate)) AS rate_effect,
        (share - reference_share) * (coalesce(reference_rate, rate) - reference_value) AS mix_effect
    FROM cells
)
SELECT *, (
    SELECT 1 + count(*) FROM effects other
    WHERE (other.level, other.dimension, other.metric) = (own.level, own.dimension, own.metric)
        AND if(own.direction = 'spike', 1, -1)
            * (other.rate_effect + other.mix_effect - own.rate_effect - own.mix_effect) > 1e-9
)::INT AS driver_rank
FROM effects own
