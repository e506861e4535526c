WITH suggestions AS (${suggestions})
SELECT country AS market, * FROM suggestions WHERE country IS NOT NULL
UNION ALL
SELECT 'ALL_MARKETS', * FROM suggestions
