WITH latest AS (
    SELECT market, reply_id FROM model_replies WHERE reply_kind = 'panel'
    QUALIFY row_number() OVER (PARTITION BY market ORDER BY received_at DESC, reply_id DESC) = 1
)
SELECT market, total_suggestions, acceptance_rate_total, dismissal_rate_total, no_action_rate, reply_id,
    CASE WHEN reply_id IS NULL THEN 'no_reply' WHEN count(block_no) = 0 THEN 'unavailable' ELSE 'ok' END AS status,
    max(kicker) AS kicker,
    max(block_text) FILTER (block_type = 'headline') AS headline,
    string_agg(block_text, chr(10) ORDER BY block_no) FILTER (block_type = 'bullet') AS bullets,
    (count(*) FILTER (block_type = 'bullet'))::INT AS bullet_count
FROM (SELECT market, ${measures} FROM (${market_suggestions}) GROUP BY ALL)
LEFT JOIN latest USING (market)
LEFT JOIN (${summary_blocks}) USING (reply_id)
GROUP BY market, total_suggestions, acceptance_rate_total, dismissal_rate_total, no_action_rate, reply_id
