WITH reach AS (SELECT market, customer_type, ${reach} FROM (${market_suggestions}) GROUP BY ALL)
FROM reach
UNION ALL
SELECT market, 'HCP', 0, 0, 0, 0, 0 FROM reach GROUP BY market HAVING bool_and(customer_type = 'HCO')
