SELECT market, medicine, usecase,
    dense_rank() OVER (PARTITION BY market ORDER BY volume DESC, medicine)::INT AS brand_rank,
    row_number() OVER (PARTITION BY market, medicine ORDER BY total_suggestions DESC, usecase)::INT AS usecase_rank,
    (usecase_rank + 7) // 8 AS page_no,
    total_suggestions, acceptance_rate_total, dismissal_rate_total, no_action_rate,
    len([cut FOR cut IN [0.40, 0.60, 0.80] IF acceptance_rate_total >= cut])::INT AS acceptance_band,
    len([cut FOR cut IN [0.10, 0.20, 0.35] IF dismissal_rate_total >= cut])::INT AS dismissal_band,
    len([cut FOR cut IN [0.30, 0.50] IF no_action_rate >= cut])::INT AS no_action_band,
    printf('%.0f%%', acceptance_rate_total * 100) AS acceptance_label,
    if(dismissal_rate_total <= 0.01, '0%', printf('%.0f%%', dismissal_rate_total * 100)) AS dismissal_label,
    if(no_action_rate <= 0.01, '0%', printf('%.0f%%', no_action_rate * 100)) AS no_action_label
FROM (
    SELECT *, sum(total_suggestions) OVER (PARTITION BY market, medicine) AS volume FROM (${kpi_by_market_usecase})
)
