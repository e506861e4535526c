-- The clean table with its derived dimensions.
SELECT *,
    strftime(sugg_posted_date, '%Y-%m') AS month,
    if(starts_with(sugg_name, 'CEI'), 'CEI', sugg_name) AS usecase,
    if(ends_with(hcp_id, 'HCO'), 'HCO', 'HCP') AS customer_type,
    CASE WHEN is_dismissed = 1 AND survey_dismissal_answer_1 IS NOT NULL
        THEN coalesce(dismissal_reason_clean, '') END AS reason
FROM (${ingest_clean_suggestions})
