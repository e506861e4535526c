SELECT market,
    row_number() OVER (PARTITION BY market ORDER BY count(*) DESC, salesforce_sk, customer_type, medicine)::INT
        AS team_rank,
    salesforce_sk, replace(salesforce_sk, 'ORG_FIELD_', '') AS team, customer_type, medicine, ${reach}
FROM (${market_suggestions})
WHERE salesforce_sk IS NOT NULL AND medicine IS NOT NULL
GROUP BY market, salesforce_sk, customer_type, medicine
QUALIFY team_rank <= 10
