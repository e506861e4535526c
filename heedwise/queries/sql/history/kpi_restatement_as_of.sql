WITH known AS (
    FROM (${described_snapshots})
    JOIN (SELECT DISTINCT strftime(generated_date, '%Y-%m') AS as_of_month FROM suggestion_snapshots)
        ON strftime(generated_date, '%Y-%m') <= as_of_month
    QUALIFY row_number() OVER (PARTITION BY as_of_month, guid ORDER BY ${winner_first}) = 1
)
SELECT as_of_month, country, month, total_suggestions, accept_count, dismiss_count, ignored_cnt, adherence_rate
FROM (
    SELECT as_of_month, country, strftime(sugg_posted_date, '%Y-%m') AS month, ${measures}
    FROM known
    WHERE ${is_actionable} AND country IS NOT NULL AND sugg_posted_date IS NOT NULL
    GROUP BY ALL
)
