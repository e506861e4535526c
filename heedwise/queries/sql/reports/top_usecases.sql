SELECT market, row_number() OVER (PARTITION BY market ORDER BY volume DESC, usecase)::INT AS usecase_rank,
    usecase, volume AS total_suggestions, brands
FROM (
    SELECT market, usecase, sum(total_suggestions)::BIGINT AS volume, count(*) AS brands
    FROM (${kpi_by_market_usecase})
    GROUP BY ALL
)
QUALIFY usecase_rank <= 10
