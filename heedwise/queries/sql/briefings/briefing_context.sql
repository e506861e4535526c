WITH totals AS (
    SELECT market, count(DISTINCT usecase) AS total_ucs, ${measures} FROM (${market_suggestions}) GROUP BY ALL
),
weak AS (
    SELECT market, list(struct_pack(brand, usecase, metric, value, suggestions) ORDER BY brand, usecase) AS items
    FROM (${flagged_usecases}) GROUP BY ALL
),
good AS (
    SELECT market, list(struct_pack(brand, usecase, acceptance, suggestions, tier) ORDER BY position) AS items
    FROM (${strong_usecases}) GROUP BY ALL
)
SELECT market,
    if(market = 'ALL_MARKETS', 'All markets', coalesce(country_name, market)) AS market_name,
    if(market = 'ALL_MARKETS', 'All markets', market_name || ' (' || market || ')') AS market_label,
    (
        SELECT strftime(min(generated_date), '%b %Y') || ' – ' || strftime(max(generated_date), '%b %Y')
        FROM suggestion_snapshots
    ) AS period,
    total_suggestions, acceptance_rate_total AS acceptance_rate, dismissal_rate_total AS dismissal_rate,
    no_action_rate, total_ucs, coalesce(weak.items, []) AS flagged, coalesce(good.items, []) AS strong
FROM totals
LEFT JOIN weak USING (market)
LEFT JOIN good USING (market)
LEFT JOIN market_names ON country_code = market
