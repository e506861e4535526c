WITH cells AS (SELECT market, medicine, usecase, acceptance_rate_total AS rate FROM (${kpi_by_market_usecase}))
SELECT market, medicine, usecase_rank AS column_no, usecase, rate AS acceptance_rate_total,
    CASE WHEN rate >= 0.71 THEN 3 WHEN rate >= 0.51 THEN 2 WHEN rate >= 0.31 THEN 1 WHEN rate >= 0 THEN 0 END AS band,
    coalesce(printf('%.0f%%', rate * 100), '') AS label
FROM (SELECT DISTINCT market, medicine FROM cells)
JOIN (${top_usecases}) USING (market)
LEFT JOIN cells USING (market, medicine, usecase)
