SELECT market, suggestions, coalesce(status, 'no_route') AS status, owner_name, owner_email,
    if(len(cc) = 0, '', array_to_string(cc, ', ')) AS cc, role
FROM (SELECT country AS market, count(*) AS suggestions FROM (${suggestions}) WHERE country IS NOT NULL GROUP BY ALL)
LEFT JOIN (${owner_audit}) codes ON codes.country_code = upper(trim(market, ${white_space}))
LEFT JOIN (${owners}) owners ON owners.line_no = if(codes.entries = 1, codes.first_line, NULL)
