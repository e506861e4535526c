WITH counted AS (
    SELECT *,
        count(*) OVER (
            PARTITION BY hcp_id ORDER BY sugg_posted_date::DATE
            RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) AS earlier
    FROM (${ingest_clean_suggestions})
    WHERE sugg_posted_date IS NOT NULL AND hcp_id <> ''
)
SELECT country, prior_band, total_suggestions, customers, acceptance_rate_total, dismissal_rate_total, no_action_rate
FROM (
    SELECT country,
        CASE WHEN earlier < 2 THEN earlier::VARCHAR WHEN earlier < 5 THEN '2-4' WHEN earlier < 20 THEN '5-19'
            ELSE '20+' END AS prior_band,
        count(DISTINCT hcp_id) AS customers, ${measures}
    FROM counted
    WHERE country IS NOT NULL
    GROUP BY ALL
)
