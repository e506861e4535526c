SELECT country, medicine, month,
    count(*) FILTER (is_before) AS total_before,
    count(*) FILTER (is_before AND is_accepted = 1) AS accepted_before,
    count(*) FILTER (is_before AND is_dismissed = 1) AS dismissed_before,
    count(*) FILTER (is_before AND is_ignored = 1) AS ignored_before,
    count(*) FILTER (NOT is_before) AS total_after,
    count(*) FILTER (NOT is_before AND is_accepted = 1) AS accepted_after,
    count(*) FILTER (NOT is_before AND is_dismissed = 1) AS dismissed_after,
    count(*) FILTER (NOT is_before AND is_ignored = 1) AS ignored_after
FROM (
    (WITH ${first_half_snapshots} SELECT *, true AS is_before FROM (${suggestions}))
    UNION ALL
    SELECT *, false FROM (${suggestions})
)
GROUP BY ALL
