WITH monthly AS (
    SELECT market, month, date_trunc('month', sugg_posted_date) AS start, ${measures}
    FROM (${market_suggestions})
    WHERE month IS NOT NULL
    GROUP BY ALL
)
SELECT market, this.month, this.total_suggestions, this.adherence_rate, this.acceptance_rate_total,
    max(near.adherence_rate) FILTER (near.start = this.start - INTERVAL 1 MONTH) AS previous_adherence_rate,
    max(near.acceptance_rate_total) FILTER (near.start = this.start - INTERVAL 1 MONTH) AS previous_acceptance_rate,
    sum(near.total_suggestions - near.ignored_cnt) / sum(near.total_suggestions) AS trailing_adherence_rate,
    sum(near.accept_count) / sum(near.total_suggestions) AS trailing_acceptance_rate
FROM monthly this JOIN monthly near USING (market)
WHERE near.start BETWEEN this.start - INTERVAL 2 MONTH AND this.start
GROUP BY ALL
