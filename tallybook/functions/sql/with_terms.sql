-- The rows of a table with the canonical and folded forms of their search_term. DuckDB cannot decompose text,
-- so the decompositions of Latin, Greek and Cyrillic letters are found by composing letters with marks.
WITH singles AS (
    SELECT chr(CAST(letter AS INT)) || chr(CAST(mark AS INT)) AS parts
    FROM (SELECT unnest(range(65, 123) || range(913, 970) || range(1040, 1104)) AS letter), range(768, 818) marks(mark)
    WHERE length(nfc_normalize(parts)) = 1
), decompositions AS (
    SELECT nfc_normalize(parts) AS letter, arg_min(parts, contains(parts, chr(770) || chr(803))
                                                          OR contains(parts, chr(774) || chr(803))
                                                          OR ends_with(parts, chr(795))) AS parts
    FROM (FROM singles UNION ALL SELECT parts || chr(CAST(mark AS INT)) FROM singles, range(768, 818) marks(mark))
    WHERE length(nfc_normalize(parts)) = 1 GROUP BY 1
), letters AS (
    SELECT search_term, unnest(chars) AS letter, generate_subscripts(chars, 1) AS place
    FROM (SELECT DISTINCT search_term, string_split(nfc_normalize(search_term), '') AS chars FROM $1)
), decomposed AS (
    SELECT search_term, string_agg(coalesce(parts, letter), '' ORDER BY place) AS nfd
    FROM letters LEFT JOIN decompositions USING (letter) GROUP BY 1
), moved AS (
    SELECT search_term, nfd, '([\x{300}\x{301}\x{303}\x{309}\x{323}])' AS tone,
           nfd.regexp_replace(tone || '([aeiouy\x{302}\x{306}\x{31b}]+)', '\2\1', 'gi')
              .regexp_replace('([\x{302}\x{306}\x{31b}])([^\n])' || tone, '\1\3\2', 'g')
              .regexp_replace('([ae])([iouy])' || tone, '\1\3\2', 'gi')
              .regexp_replace('([oy])([iuy])' || tone, '\1\3\2', 'gi')
              .regexp_replace('(qu)|(u)([aeiou])' || tone, '\1\2\4\3', 'gi')
              .regexp_replace('(gi)|(i)([aeiouy])' || tone, '\1\2\4\3', 'gi') AS new_style,
           new_style.regexp_replace(tone || '([\pL\pN_])', chr(64976) || '\1\2', 'g')
              .regexp_replace('(q[ou])|([ou])([aeoy])' || tone, '\1\2\4\3', 'gi')
              .replace(chr(64976), '') AS old_style
    FROM decomposed
), forms AS (
    SELECT search_term, nfc_normalize(old_style) AS term, nfc_normalize(new_style) AS new_term,
           (lower(nfd)).regexp_replace('[\x{300}-\x{36f}]', '', 'g').replace('đ', 'd').nfc_normalize()
              .regexp_replace('[[:space:]]+', ' ', 'g').trim(' ') AS folded,
           regexp_matches(nfd, '[đĐ\x{300}-\x{36f}]') AS accented
    FROM moved
)
SELECT * FROM $1 LEFT JOIN forms USING (search_term)
