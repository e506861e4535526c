WITH entered AS (
    SELECT *,
        if(upper(coalesce(country, '')) IN ('', 'ALL'), 'ALL_MARKETS', upper(country)) AS market,
        try_cast(regexp_extract(start_date, '^\d{4}-\d\d-\d\d\z') AS DATE) AS first_day,
        try_cast(regexp_extract(end_date, '^\d{4}-\d\d-\d\d\z') AS DATE) AS final_day
    FROM report_requests
)
SELECT request_id, market,
    if(market = 'ALL_MARKETS', 'All markets', coalesce(country_name, market)) AS market_name,
    if(market = 'ALL_MARKETS', 'All markets', market_name || ' (' || market || ')') AS market_label,
    CASE
        WHEN coalesce(start_date, '') = '' OR coalesce(end_date, '') = '' THEN 'missing_date'
        WHEN first_day IS NULL OR final_day IS NULL THEN 'bad_date'
        WHEN final_day <= first_day THEN 'bad_range'
        ELSE 'ok'
    END AS status,
    if(
        status = 'bad_date', start_date || ' – ' || end_date,
        strftime(first_day, '%b %Y') || ' – ' || strftime(final_day, '%b %Y')
    ) AS period_label,
    if(
        status = 'bad_date', start_date || ' – ' || end_date,
        strftime(first_day, '%B %Y') || ' – ' || strftime(final_day, '%B %Y')
    ) AS period_long
FROM entered LEFT JOIN market_names ON country_code = market
