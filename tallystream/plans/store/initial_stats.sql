-- Number and total of the count records per first code point.
SELECT left(word, 1) AS initial, count(*) AS records, sum(tally)::DOUBLE AS total
FROM count_writes
WHERE word <> '' AND tally IS NOT NULL
GROUP BY initial
