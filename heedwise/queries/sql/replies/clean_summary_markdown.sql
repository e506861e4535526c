SELECT DISTINCT reply_id, reply_kind, market,
    trim(
        regexp_replace(
            regexp_replace(reply_text, '(?s)\*\*(.+?)\*\*', '\1', 'g'), '\\([\\`*_{}\[\]()#+.!~>-])', '\1', 'g'
        ),
        ${white_space}
    ) AS clean_text,
    clean_text <> reply_text AS changed
FROM model_replies
WHERE reply_kind IN ('email', 'panel') AND reply_id IN (SELECT reply_id FROM (${validate_replies}) WHERE status = 'ok')
