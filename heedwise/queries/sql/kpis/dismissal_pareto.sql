SELECT market, row_number() OVER ranked::INT AS reason_rank, reason, dismissals,
    dismissals / sum(dismissals) OVER (PARTITION BY market) AS pct,
    sum(dismissals) OVER ranked / sum(dismissals) OVER (PARTITION BY market) AS cumulative_pct
FROM (
    SELECT market, reason, count(*) AS dismissals FROM (${market_suggestions}) WHERE reason IS NOT NULL GROUP BY ALL
)
WINDOW ranked AS (PARTITION BY market ORDER BY dismissals DESC, reason)
QUALIFY reason_rank <= 15
