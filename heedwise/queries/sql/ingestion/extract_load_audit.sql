WITH lines AS (
    SELECT *,
        [
            'guid', 'suggestion_external_id_vod__c', 'record_type_name_vod__c', 'sugg_posted_date',
            'sugg_expiry_date', 'dismissal_date', 'response_date', 'sugg_completion_date', 'adopted_vod__c',
            'actioned_vod__c', 'dismissed_vod__c', 'marked_as_complete_vod__c', 'metric_group_sk', 'prod_name',
            'sugg_name', 'survey_dismissal_answer_1', 'hcp_id', 'rep_id', 'rep_name', 'salesforce_sk'
        ] AS expected,
        NOT is_header AND NOT is_blank AS has_data
    FROM (${split_lines})
)
SELECT file_name,
    len(header)::INT AS header_columns,
    coalesce(array_to_string(list_sort([name FOR name IN expected IF name NOT IN header]), ','), '') AS missing_columns,
    coalesce(array_to_string(list_sort([name FOR name IN header IF name NOT IN expected]), ','), '') AS unknown_columns,
    count(*) FILTER (has_data AND len(fields) <= len(header)) AS loaded_lines,
    count(*) FILTER (has_data AND len(fields) < len(header)) AS padded_lines,
    count(*) FILTER (has_data AND len(fields) > len(header)) AS skipped_lines,
    count(*) FILTER (is_blank AND NOT is_header) AS blank_lines
FROM lines
GROUP BY file_name, header, expected
