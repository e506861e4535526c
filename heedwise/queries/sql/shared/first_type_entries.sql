SELECT stripped AS metric_sk, suggestion_type, line_no, count(*) OVER (PARTITION BY stripped) - 1 AS ignored_rows
FROM (SELECT *, trim(metric_sk, ${white_space}) AS stripped FROM suggestion_types)
WHERE stripped <> ''
QUALIFY line_no = min(line_no) OVER (PARTITION BY stripped)
