SELECT * EXCLUDE (market) FROM (${market_trend_findings}) WHERE market = 'ALL_MARKETS'
