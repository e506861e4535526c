WITH summaries AS (
    SELECT market, clean_text
    FROM (${clean_summary_markdown}) JOIN (SELECT reply_id, received_at FROM model_replies) USING (reply_id)
    WHERE reply_kind = 'email'
    QUALIFY row_number() OVER (PARTITION BY market ORDER BY received_at DESC, reply_id DESC) = 1
),
gathered AS (
    SELECT market, attachment_key, owner_name, owner_email, cc, clean_text, len(flagged) AS flagged_count,
        'Use case review — ' || market_name || ' (' || period || ')' AS subject,
        CASE
            WHEN status <> 'resolved' THEN status
            WHEN clean_text IS NULL THEN 'no_summary'
            WHEN size_bytes IS NULL THEN 'no_attachment'
            WHEN size_bytes > 31457280 THEN 'attachment_too_large'
            ELSE 'ready'
        END AS status
    FROM (
        SELECT *, printf('reports/%s/performance_report_%s.pptx', market, market) AS attachment_key
        FROM (${route_markets})
    )
    JOIN (${briefing_context}) USING (market)
    LEFT JOIN summaries USING (market)
    LEFT JOIN store_objects ON object_key = attachment_key
),
drafts AS (
    SELECT market, owner_email AS recipient, cc, subject,
        concat_ws(chr(10), 'Hello ' || owner_name || ',', '', clean_text, '', 'Best regards,', 'Field Analytics')
            AS body,
        trim(regexp_replace(subject, '[^A-Za-z0-9._-]+', '_', 'g')[:60], '_') AS slug
    FROM gathered
    WHERE status = 'ready'
)
FROM (SELECT market, status, flagged_count, attachment_key FROM gathered) LEFT JOIN drafts USING (market)
