SELECT grouped_by, group_value, reason AS reason_clean, count(*) AS dismissals,
    count(*) / sum(count(*)) OVER (PARTITION BY grouped_by, group_value) AS pct
FROM (SELECT country, medicine, reason FROM (${suggestions}) WHERE reason IS NOT NULL)
UNPIVOT (group_value FOR grouped_by IN (country, medicine))
GROUP BY grouped_by, group_value, reason
