WITH markets AS (SELECT DISTINCT market FROM (${market_suggestions})),
pages AS (
    SELECT market, 6 + row_number() OVER (PARTITION BY market ORDER BY brand_rank, page_no)::INT AS slide_no,
        'usecases' AS slide, medicine || if(page_no > 1, ' (cont.)', '') AS label, count(*) AS data_rows
    FROM (${usecase_scorecard})
    GROUP BY market, brand_rank, medicine, page_no
)
FROM pages
UNION ALL SELECT market, 3, 'executive_view', NULL, count(team_rank)
    FROM markets LEFT JOIN (${team_coverage}) USING (market) GROUP BY market
UNION ALL SELECT market, 4, 'adherence', NULL, count(brand_rank)
    FROM markets LEFT JOIN (${brand_ranking}) USING (market) GROUP BY market
UNION ALL SELECT market, 5, 'dismissal_reasons', NULL, count(reason_rank)
    FROM markets LEFT JOIN (${top_reasons}) USING (market) GROUP BY market
UNION ALL SELECT market, 6, 'heatmap', NULL, count(column_no)
    FROM markets LEFT JOIN (${acceptance_heatmap}) USING (market) GROUP BY market
UNION ALL SELECT market, coalesce(last_page, 6) + 1, 'anomalies', NULL, count(position)
    FROM markets
    LEFT JOIN (SELECT market, max(slide_no) AS last_page FROM pages GROUP BY market) USING (market)
    LEFT JOIN (${top_anomalies}) USING (market)
    GROUP BY market, last_page
