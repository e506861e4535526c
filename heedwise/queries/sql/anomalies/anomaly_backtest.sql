SELECT * EXCLUDE (market, is_latest) FROM (${market_scores}) WHERE market = 'ALL_MARKETS'
