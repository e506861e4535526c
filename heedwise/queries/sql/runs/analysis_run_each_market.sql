SELECT market, ${summary}
FROM (${market_suggestions}) FULL JOIN (SELECT 'ALL_MARKETS' AS market) USING (market)
WHERE market <> ''
GROUP BY ALL
