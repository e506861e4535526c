WITH written AS (
    SELECT reply_id, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS raw
    FROM (SELECT *, regexp_split_to_array(clean_text, '\r?\n') AS lines FROM (${clean_summary_markdown}))
    WHERE reply_kind = 'panel'
),
cleaned AS (
    SELECT *,
        trim(
            regexp_replace(regexp_replace(raw, '\*\*(.+?)\*\*', '\1', 'g'), '\\([_*`~#>])', '\1', 'g'), ${white_space}
        ) AS line
    FROM written
),
typed AS (
    SELECT reply_id, line, row_number() OVER (PARTITION BY reply_id ORDER BY line_no)::INT AS block_no,
        list_filter([trim(part, ${white_space}) FOR part IN string_split(line, '|')], lambda part: part <> '') AS parts,
        CASE
            WHEN is_bullet THEN 'bullet'
            WHEN line_no = min(line_no) OVER (PARTITION BY reply_id, is_bullet) THEN 'headline'
            ELSE 'paragraph'
        END AS block_type
    FROM (SELECT *, regexp_matches(line, '^[-–•]${space}') AS is_bullet FROM cleaned WHERE line <> '')
)
SELECT reply_id, block_no, block_type,
    if(block_type = 'headline' AND len(parts) > 1, array_to_string(parts[:-2], '  ·  '), NULL) AS kicker,
    CASE block_type
        WHEN 'bullet' THEN regexp_replace(line, '^.${space}+', '')
        WHEN 'headline' THEN coalesce(parts[-1], line)
        ELSE line
    END AS block_text
FROM typed
