SELECT market,
    row_number() OVER (PARTITION BY market ORDER BY acceptance_rate_total DESC, medicine, usecase)::INT AS position,
    medicine AS brand, usecase, acceptance_rate_total AS acceptance, total_suggestions AS suggestions,
    if(acceptance_rate_total >= 0.8, 'very good', 'good') AS tier
FROM (${kpi_by_market_usecase})
WHERE total_suggestions >= 50 AND acceptance_rate_total >= 0.7 AND dismissal_rate_total <= 0.2 AND no_action_rate <= 0.2
