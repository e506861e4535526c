WITH reps AS (
    SELECT country, rep_id, count(DISTINCT hcp_id) AS customers, ${measures}
    FROM (${suggestions})
    WHERE country IS NOT NULL AND rep_id IS NOT NULL
    GROUP BY ALL
)
SELECT country, rep_id, total_suggestions, customers, adherence_rate, acceptance_rate_total, dismissal_rate_total,
    no_action_rate,
    CASE WHEN total_suggestions >= 50
        THEN rank() OVER (PARTITION BY country, total_suggestions >= 50 ORDER BY adherence_rate DESC)::INT
    END AS adherence_rank,
    sum(total_suggestions - ignored_cnt) OVER everyone / sum(total_suggestions) OVER everyone AS country_adherence_rate
FROM reps
WINDOW everyone AS (PARTITION BY country)
