count(is_accepted) AS total_rows,
coalesce(string_agg(DISTINCT country, ',' ORDER BY country), '') AS countries,
coalesce(string_agg(DISTINCT medicine, ',' ORDER BY medicine), '') AS medicines,
count(*) FILTER (is_accepted = 1) AS accepted,
count(*) FILTER (is_dismissed = 1) AS dismissed,
count(*) FILTER (is_ignored = 1) AS ignored,
avg(is_accepted) AS accepted_share,
avg(is_dismissed) AS dismissed_share,
avg(is_ignored) AS ignored_share
