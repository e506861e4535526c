SELECT market, medicine, usecase, ${measures}
FROM (${market_suggestions})
WHERE medicine IS NOT NULL AND usecase IS NOT NULL
GROUP BY ALL
