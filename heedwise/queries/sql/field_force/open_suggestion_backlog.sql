SELECT rep_id, check_date, count(*) AS open_suggestions, min(sugg_posted_date) AS oldest_posted
FROM (${ingest_clean_suggestions})
JOIN (SELECT DISTINCT generated_date AS check_date FROM suggestion_snapshots)
    ON sugg_posted_date <= check_date
    AND coalesce(least(sugg_expiry_date, dismissal_date, response_date, sugg_completion_date), 'infinity') > check_date
WHERE rep_id IS NOT NULL
GROUP BY ALL
