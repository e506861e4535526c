SELECT * EXCLUDE (market) FROM (${market_findings}) WHERE market = 'ALL_MARKETS'
