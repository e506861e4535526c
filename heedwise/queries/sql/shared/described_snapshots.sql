-- Every snapshot as it would stand in the clean table if it won and were actionable.
SELECT
    s.* EXCLUDE (moments, numbers, flags) REPLACE (
        trim(suggestion_external_id_vod__c, ${white_space}) AS suggestion_external_id_vod__c,
        trim(record_type_name_vod__c, ${white_space}) AS record_type_name_vod__c,
        moments[1] AS sugg_posted_date,
        moments[2] AS sugg_expiry_date,
        moments[3] AS dismissal_date,
        moments[4] AS response_date,
        moments[5] AS sugg_completion_date,
        flags[1] AS adopted_vod__c,
        flags[2] AS actioned_vod__c,
        flags[3] AS dismissed_vod__c,
        flags[4] AS marked_as_complete_vod__c,
        trim(metric_group_sk, ${white_space}) AS metric_group_sk
    ),
    t.metric_sk,
    t.suggestion_type,
    regexp_extract(prod_name, '^[^_]*') AS country,
    CASE WHEN contains(prod_name, '_') THEN regexp_extract(prod_name, '(?s)_(.*)', 1) END AS medicine,
    (flags[2] = 1 OR flags[4] = 1)::INT AS is_accepted,
    (flags[3] = 1)::INT AS is_dismissed,
    greatest(is_accepted, is_dismissed) AS is_adhered,
    (flags[2] = 1)::INT AS is_executed,
    1 - is_adhered AS is_ignored,
    nullif(rtrim(trim(regexp_replace(survey_dismissal_answer_1, '^\p{Nd}+\.', ''), ${white_space}), '.'), '')
        AS dismissal_reason_clean
FROM (${parsed_snapshots}) s
LEFT JOIN (${first_type_entries}) t ON trim(s.metric_group_sk, ${white_space}) = t.metric_sk
