SELECT market,
    count(*) FILTER (severity = 'critical') AS critical_count,
    count(*) FILTER (severity = 'warning') AS warning_count
FROM (SELECT DISTINCT market FROM (${market_suggestions}))
LEFT JOIN (${market_findings}) USING (market)
GROUP BY ALL
