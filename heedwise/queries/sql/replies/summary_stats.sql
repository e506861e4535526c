SELECT reply_id, reply_kind, length(clean_text)::INT AS characters,
    len([
        piece FOR piece IN regexp_split_to_array(clean_text || ' ', '[.!?]${space}')
        IF trim(piece, ${white_space}) <> ''
    ])::INT AS sentences
FROM (${clean_summary_markdown})
