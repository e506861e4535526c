WITH ${first_quarter_snapshots}
FROM (
    WITH suggestion_snapshots AS MATERIALIZED (
        SELECT * EXCLUDE (last_status_ts) FROM (${dedup_latest_snapshot}) WHERE split_part(prod_name, '_', 1) = 'GB'
    ),
    paged AS (
        SELECT *, 6 + dense_rank() OVER (PARTITION BY market ORDER BY brand_rank, page_no) AS slide_no
        FROM (${usecase_scorecard})
    ),
    figures (market, slide_no, dataset, medicine, item, detail, value) AS (
        SELECT market, 3, 'customer_reach', NULL, customer_type, NULL, customers::DOUBLE FROM (${customer_reach})
        UNION ALL SELECT market, 3, 'team_coverage', medicine, salesforce_sk, customer_type, reps
            FROM (${team_coverage})
        UNION ALL SELECT market, 4, 'brand_ranking', medicine, NULL, NULL, adherence_rate FROM (${brand_ranking})
        UNION ALL SELECT market, 5, 'top_reasons', NULL, reason, NULL, pct FROM (${top_reasons})
        UNION ALL SELECT market, 6, 'acceptance_heatmap', medicine, usecase, NULL, acceptance_rate_total
            FROM (${acceptance_heatmap})
        UNION ALL SELECT market, slide_no, 'usecase_scorecard', medicine, usecase, NULL, total_suggestions FROM paged
        UNION ALL SELECT market, slide_no, 'threshold_callouts', medicine, usecase, label, total_suggestions
            FROM (${threshold_callouts}) JOIN paged USING (market, medicine, usecase, total_suggestions) WHERE shown
        UNION ALL SELECT market, (SELECT coalesce(max(slide_no), 6) + 1 FROM paged), 'top_anomalies', NULL,
            position::VARCHAR, details, NULL FROM (${top_anomalies})
    )
    SELECT coalesce((SELECT country_name FROM market_names WHERE country_code = 'GB'), 'GB') || ' (GB)' AS market_label,
        'Jan 2025 – Mar 2025' AS period_label, 'January 2025 – March 2025' AS period_long,
        * EXCLUDE (market) REPLACE (slide_no::INT AS slide_no)
    FROM figures
    WHERE market = 'GB'
)
