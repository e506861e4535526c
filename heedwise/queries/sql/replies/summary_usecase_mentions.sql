WITH counted AS (
    SELECT reply_id, market, medicine, usecase,
        len([
            start FOR start IN range(1, length(clean_text) + 1)
            IF substr(clean_text, start, length(phrase)) = phrase
                AND NOT regexp_matches(clean_text[start - 1] || clean_text[start + length(phrase)], '\w')
        ])::INT AS mentions
    FROM (${clean_summary_markdown})
    JOIN (SELECT *, medicine || ' ' || usecase AS phrase FROM (${kpi_by_market_usecase})) USING (market)
    WHERE contains(clean_text, phrase)
),
listed AS (
    SELECT market, brand AS medicine, usecase, if(low_volume, 'flagged_low_volume', 'flagged') AS listed_as
    FROM (${flagged_usecases})
    UNION ALL
    SELECT market, brand, usecase, 'strong' FROM (${strong_usecases})
)
SELECT counted.*, coalesce(listed_as, 'unlisted') AS standing, mentions = 1 AND listed_as IS NOT NULL AS allowed
FROM counted LEFT JOIN listed USING (market, medicine, usecase)
WHERE mentions > 0
