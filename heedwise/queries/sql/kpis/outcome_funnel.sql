WITH suggestions AS (${market_suggestions}),
markets AS (
    SELECT market,
        [
            count(is_adhered), count(*) FILTER (is_adhered = 1),
            count(*) FILTER (is_accepted = 1), count(*) FILTER (is_executed = 1)
        ] AS reached
    FROM suggestions FULL JOIN (SELECT 'ALL_MARKETS' AS market) USING (market)
    GROUP BY ALL
)
SELECT market, stage_no,
    ['Total Suggestions', 'Adhered', 'Accepted', 'Executed'][stage_no] AS stage,
    reached[stage_no] AS suggestions,
    if(stage_no = 1, 1, coalesce(reached[stage_no] / nullif(reached[1], 0), 0)) AS pct_of_total,
    coalesce((reached[stage_no - 1] - reached[stage_no]) / nullif(reached[stage_no - 1], 0), 0) AS drop_off_pct
FROM (SELECT *, unnest([1, 2, 3, 4]) AS stage_no FROM markets)
