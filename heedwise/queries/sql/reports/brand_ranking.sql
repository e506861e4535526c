SELECT market, row_number() OVER (PARTITION BY market ORDER BY total_suggestions DESC, medicine)::INT AS brand_rank,
    medicine, total_suggestions, adherence_rate, adherence_due_to_acceptance, adherence_due_to_dismissal,
    accept_count + dismiss_count AS responses
FROM (SELECT market, medicine, ${measures} FROM (${market_suggestions}) WHERE medicine IS NOT NULL GROUP BY ALL)
