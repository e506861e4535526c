SELECT * EXCLUDE (market) FROM (${market_bound_findings}) WHERE market = 'ALL_MARKETS'
