-- Each raw title decoded once and twice. A token is one UTF-8 sequence, whole or cut short, or
-- one plain character.
WITH spellings AS (
    SELECT DISTINCT split_part(raw_line, ' ', 2) AS raw_title,
           '(?is)(?:%c[2-9a-f]|%d[0-9a-f])%[89ab][0-9a-f]'
           || '|(?:%e0%[ab]|%ed%[89]|%e[1-9abcef]%[89ab])[0-9a-f](?:%[89ab][0-9a-f])?'
           || '|(?:%f0%[9ab]|%f[123]%[89ab]|%f4%8)[0-9a-f](?:%[89ab][0-9a-f]){0,2}'
           || '|%[0-9a-f]{2}|.' AS token
    FROM pagecount_lines
), once AS (
    SELECT *, split_part(coalesce(array_to_string(list_transform(
               regexp_extract_all(replace(raw_title, '+', ' '), token),
               lambda t: coalesce(try(url_decode(t)), chr(65533))), ''), ''), '#', 1)
               AS decoded_title
    FROM spellings
)
SELECT raw_title, decoded_title,
       lower(coalesce(array_to_string(list_transform(
           regexp_extract_all(replace(decoded_title, '+', ' '), token),
           lambda t: coalesce(try(url_decode(t)), chr(65533))), ''), '')) AS title
FROM once
