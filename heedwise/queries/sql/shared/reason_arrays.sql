-- Every reply with reasons: its `reasons`, and its `fault` if it has one other than their number.
WITH sliced AS (
    SELECT DISTINCT *, regexp_extract(reply_text, '(?s)\[.*\]') AS slice FROM model_replies WHERE reply_kind = 'reasons'
),
judged AS (
    SELECT *,
        CASE
            WHEN reply_text IS NULL THEN 'missing'
            WHEN starts_with(trim(reply_text, ${white_space}), chr(9888)) THEN 'error'
            WHEN slice = '' THEN 'no_array'
            WHEN NOT json_valid(slice) THEN 'bad_json'
            -- DuckDB's parser lets trailing commas and the words for non-numbers pass.
            WHEN regexp_matches(regexp_replace(slice, '"(?:[^"\\]|\\.)*"', '0', 'g'), '(?i),\s*[\]}]|nan|inf')
                THEN 'bad_json'
        END AS fault
    FROM sliced
)
SELECT *,
    [
        CASE coalesce(item::VARCHAR, 'null')
            WHEN 'true' THEN 'True' WHEN 'false' THEN 'False' WHEN 'null' THEN 'None'
            ELSE trim(item ->> '$', ${white_space})
        END
        FOR item IN json_extract(if(fault IS NULL, slice, '[]'), '$[*]')
    ] AS reasons
FROM judged
