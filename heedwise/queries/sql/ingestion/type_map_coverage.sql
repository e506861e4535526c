SELECT metric_sk, suggestion_type,
    CASE
        WHEN line_no IS NULL THEN 'unmapped'
        WHEN uses IS NULL THEN 'unused'
        WHEN ${is_actionable} THEN 'actionable'
        ELSE 'not_actionable'
    END AS status,
    coalesce(uses, 0) AS suggestions
FROM (
    SELECT trim(metric_group_sk, ${white_space}) AS metric_sk, count(*) AS uses
    FROM (${dedup_latest_snapshot})
    GROUP BY 1
)
FULL JOIN (${first_type_entries}) USING (metric_sk)
