SELECT market, position, upper(severity) AS severity, dimension, metric,
    if(length(explanation) > 85, explanation[:82] || '...', explanation) AS details
FROM (${market_findings})
WHERE position <= 12
