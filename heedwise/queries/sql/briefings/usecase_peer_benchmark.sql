WITH countries AS (FROM (${kpi_by_market_usecase}) WHERE market <> 'ALL_MARKETS'),
compared AS (
    SELECT own.market, own.medicine, own.usecase, own.total_suggestions, own.acceptance_rate_total,
        count(peer.market) AS peer_markets,
        coalesce(sum(peer.total_suggestions), 0)::BIGINT AS peer_suggestions,
        sum(peer.accept_count) / sum(peer.total_suggestions) AS peer_acceptance,
        first(peer.market ORDER BY peer.acceptance_rate_total DESC, peer.market)
            FILTER (peer.total_suggestions >= 50) AS best_peer,
        own.acceptance_rate_total < 0.5 OR greatest(own.dismissal_rate_total, own.no_action_rate) > 0.2 AS weak_here,
        2 * sum(peer.accept_count) < sum(peer.total_suggestions)
            OR 5 * greatest(sum(peer.dismiss_count), sum(peer.ignored_cnt)) > sum(peer.total_suggestions) AS weak_there
    FROM countries own
    LEFT JOIN countries peer ON peer.medicine = own.medicine AND peer.usecase = own.usecase AND peer.market <> own.market
    GROUP BY ALL
)
SELECT * EXCLUDE (weak_here, weak_there),
    CASE
        WHEN least(total_suggestions, peer_suggestions) < 50 THEN 'low_volume'
        WHEN weak_here AND weak_there THEN 'weak_both'
        WHEN weak_here THEN 'weak_here'
        WHEN weak_there THEN 'weak_elsewhere'
        ELSE 'sound'
    END AS pattern
FROM compared
