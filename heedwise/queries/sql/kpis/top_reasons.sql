SELECT market, reason_rank, reason, dismissals, pct,
    if(length(reason) > 50, reason[:47] || '...', reason) AS label,
    CASE WHEN reason_rank <= 2 AND count(*) OVER (PARTITION BY market) >= 2
        THEN printf('%d. %s (%.1f%%)', reason_rank, reason[:60], pct * 100) END AS headline
FROM (${dismissal_pareto})
WHERE reason_rank <= 5
