SELECT DISTINCT reply_id, reply_kind, market,
    CASE WHEN stripped IS NULL THEN 'missing' WHEN starts_with(stripped, chr(9888)) THEN 'error' ELSE 'ok' END
        AS status,
    if(status = 'ok', stripped, NULL) AS valid_text
FROM (SELECT *, trim(reply_text, ${white_space}) AS stripped FROM model_replies)
