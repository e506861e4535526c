WITH stripped AS (
    SELECT line_no, trim(ifnull(COLUMNS(* EXCLUDE (line_no)), ''), ${white_space}) FROM market_owners
)
SELECT line_no, upper(country_code) AS country_code, owner_name, owner_email,
    list_filter(
        [trim(piece, ${white_space}) FOR piece IN regexp_split_to_array(cc_emails, '[;,]')],
        lambda piece: piece <> '' AND cc_emails <> '<TBD>'
    ) AS cc,
    role,
    owner_email LIKE '_%@_%._%' AND owner_email NOT LIKE '%@%@%' AND NOT regexp_matches(owner_email, '${space}')
        AS is_resolved
FROM stripped
WHERE country_code <> ''
