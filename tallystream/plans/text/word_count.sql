-- Occurrences of each run of ASCII letters and digits.
SELECT word, count(*) AS "count"
FROM (SELECT unnest(string_split(regexp_replace(text, '[^a-zA-Z0-9]', ' ', 'g'), ' ')) AS word FROM documents)
WHERE word <> ''
GROUP BY word
