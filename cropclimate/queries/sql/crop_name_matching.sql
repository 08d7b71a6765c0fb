-- DuckDB counts edits in bytes, so each name is first respelled with one byte per character.
-- uses: crop_name_normalization
WITH folded AS (
    SELECT DISTINCT source, crop_name, translate(crop_name, 'áàâãéêíóôõúüç-', 'aaaaeeiooouuc ') AS text
    FROM crop_name_normalization
    WHERE crop_name <> ''
), alphabet AS (
    SELECT string_agg(letter, '' ORDER BY code) AS letters,
        string_agg(chr(code::INTEGER), '' ORDER BY code) AS bytes
    FROM (
        SELECT letter, row_number() OVER () AS code
        FROM (SELECT DISTINCT unnest(regexp_extract_all(text, '(?s).')) AS letter FROM folded)
    )
), spelled AS (
    SELECT source, crop_name, translate(text, letters, bytes) AS text FROM folded, alphabet
)
SELECT s.crop_name AS survey_name,
    first(h.crop_name ORDER BY levenshtein(s.text, h.text), h.crop_name <> s.crop_name, h.crop_name)
        AS harvest_name,
    min(levenshtein(s.text, h.text))::INTEGER AS distance, count(h.crop_name) AS candidates
FROM spelled AS s LEFT JOIN spelled AS h ON h.source = 'harvest' AND levenshtein(s.text, h.text) <= 2
WHERE s.source = 'survey'
GROUP BY s.crop_name
