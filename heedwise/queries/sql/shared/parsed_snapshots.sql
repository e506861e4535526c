-- Every raw snapshot, with its five dates as `moments` and its four flags as `numbers` and `flags`.
WITH split AS (
    SELECT *,
        [
            regexp_extract(
                written,
                '^${space}*(\d{4}-\d\d?-\d\d?|\d\d?/\d\d?/\d{4}|\d{4}/\d\d?/\d\d?)'
                || '(?:[ T]((?:[01]\d|2[0-3]):[0-5]\d(?::[0-5]\d(?:\.\d{1,6})?)?)(?:Z|[+-]\d\d:\d\d)?)?${space}*\z',
                ['day', 'clock']
            )
            FOR written IN [sugg_posted_date, sugg_expiry_date, dismissal_date, response_date, sugg_completion_date]
        ] AS parts,
        [
            try_cast(regexp_extract(flag, '^\s*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)\s*\z', 1) AS DOUBLE)
            FOR flag IN [adopted_vod__c, actioned_vod__c, dismissed_vod__c, marked_as_complete_vod__c]
        ] AS numbers
    FROM suggestion_snapshots
)
SELECT * EXCLUDE (parts),
    [
        CASE
            WHEN part.day SIMILAR TO '\d{4}.*' THEN try_strptime(replace(part.day, '/', '-'), '%Y-%m-%d')
            ELSE coalesce(try_strptime(part.day, '%m/%d/%Y'), try_strptime(part.day, '%d/%m/%Y'))
        END::DATE + coalesce(nullif(part.clock, ''), '00:00')::TIME
        FOR part IN parts
    ] AS moments,
    list_max(moments) AS last_status_ts,
    [coalesce(try_cast(trunc(number) AS INT), 0) FOR number IN numbers] AS flags
FROM split
