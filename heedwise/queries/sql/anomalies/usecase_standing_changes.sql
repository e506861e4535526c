WITH quarterly AS (
    SELECT country, medicine, usecase, date_trunc('quarter', sugg_posted_date) AS start, ${measures}
    FROM (${suggestions})
    GROUP BY ALL
),
judged AS (
    SELECT *,
        CASE
            WHEN acceptance_rate_total < 0.5 OR dismissal_rate_total > 0.2 OR no_action_rate > 0.2 THEN 'flagged'
            WHEN total_suggestions >= 50 AND acceptance_rate_total >= 0.7 THEN 'strong'
            ELSE 'neutral'
        END AS standing
    FROM quarterly
)
SELECT country, medicine, usecase, year(this.start) || '-Q' || quarter(this.start) AS quarter,
    this.standing, earlier.standing AS previous_standing,
    this.total_suggestions AS suggestions, earlier.total_suggestions AS previous_suggestions,
    this.acceptance_rate_total, earlier.acceptance_rate_total AS previous_acceptance_rate_total,
    least(this.total_suggestions, earlier.total_suggestions) < 50 AS low_volume
FROM judged this JOIN judged earlier USING (country, medicine, usecase)
WHERE earlier.start = this.start - INTERVAL 3 MONTH AND earlier.standing <> this.standing
