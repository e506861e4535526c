SELECT DISTINCT generated_date, source_file, row_no, column_name, issue, raw_value
FROM (${parsed_snapshots}) s
LEFT JOIN (${first_type_entries}) t ON trim(s.metric_group_sk, ${white_space}) = t.metric_sk,
LATERAL (
    VALUES
        ('guid', 'missing_key', guid, trim(coalesce(guid, ''), ${white_space}) <> ''),
        ('sugg_posted_date', 'bad_date', sugg_posted_date, moments[1] IS NOT NULL),
        ('sugg_expiry_date', 'bad_date', sugg_expiry_date, moments[2] IS NOT NULL),
        ('dismissal_date', 'bad_date', dismissal_date, moments[3] IS NOT NULL),
        ('response_date', 'bad_date', response_date, moments[4] IS NOT NULL),
        ('sugg_completion_date', 'bad_date', sugg_completion_date, moments[5] IS NOT NULL),
        ('adopted_vod__c', 'bad_flag', adopted_vod__c, numbers[1] IN (0, 1)),
        ('actioned_vod__c', 'bad_flag', actioned_vod__c, numbers[2] IN (0, 1)),
        ('dismissed_vod__c', 'bad_flag', dismissed_vod__c, numbers[3] IN (0, 1)),
        ('marked_as_complete_vod__c', 'bad_flag', marked_as_complete_vod__c, numbers[4] IN (0, 1)),
        ('metric_group_sk', 'unmapped_type', metric_group_sk, t.metric_sk IS NOT NULL),
        ('prod_name', 'bad_product', prod_name, prod_name SIMILAR TO '(?s)[^_]+_.+')
) checks (column_name, issue, raw_value, is_sound)
WHERE is_sound IS NOT TRUE AND (
    issue NOT IN ('bad_date', 'bad_flag')
    OR (trim(raw_value, ${white_space}) <> '' AND raw_value NOT IN ('nan', 'None'))
)
