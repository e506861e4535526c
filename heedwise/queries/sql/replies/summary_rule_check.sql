WITH written AS (
    SELECT reply_id, generate_subscripts(lines, 1) AS line_no, trim(unnest(lines), ${white_space}) AS line
    FROM (SELECT *, string_split(clean_text, chr(10)) AS lines FROM (${clean_summary_markdown}))
    WHERE reply_kind = 'email'
),
labelled AS (
    SELECT *,
        list_position(
            ['Overview', 'What''s working', 'Items to review', 'Early signals', 'Recommended next step'], line
        ) AS label,
        len(regexp_split_to_array(line, '${space}+')) - 1 AS words
    FROM written
),
placed AS (
    SELECT *, lag(label IGNORE NULLS) OVER (PARTITION BY reply_id ORDER BY line_no) AS label_above FROM labelled
),
checked AS (
    SELECT reply_id,
        arg_min(line, line_no) = 'Overview' AS starts_right,
        count(*) FILTER (label = 5) > 0 AS has_next_step,
        count(*) FILTER (label <= label_above) = 0 AS order_right,
        (count(*) FILTER (label_above = 3 AND line LIKE '- %'))::INT AS review_bullets,
        (count(*) FILTER (label_above = 3 AND line LIKE '- %' AND words > 25))::INT AS long_bullets,
        bool_or(regexp_matches(line, '(^|[^A-Za-z])(?i:failure)([^A-Za-z]|\z)')) AS has_verdict
    FROM placed
    GROUP BY reply_id
)
SELECT *,
    starts_right AND has_next_step AND order_right AND review_bullets <= 4 AND long_bullets = 0 AND NOT has_verdict
        AS passed
FROM checked
