WITH texts AS (
    SELECT _row_id, rating__rating >= 4 AS liked
    FROM bronze_review_products WHERE review IS NOT NULL AND rating__rating IN (1, 2, 4, 5)
), counts AS (
    SELECT word, count(*) FILTER (liked) AS p, count(*) FILTER (NOT liked) AS n
    FROM (SELECT DISTINCT _row_id, word FROM review_words WHERE word <> '')
        JOIN texts USING (_row_id)
    GROUP BY word HAVING count(*) >= 20
)
SELECT side,
    row_number() OVER (PARTITION BY side ORDER BY direction * (p + 1) / (n + 1), word)::INT
        AS place,
    word, p AS positive_rows, n AS negative_rows,
    ln((p + 1) * (SELECT count(*) + 2 FROM texts WHERE NOT liked)
        / ((n + 1) * (SELECT count(*) + 2 FROM texts WHERE liked))) AS weight
FROM counts, (VALUES ('positive', -1), ('negative', 1)) AS sides(side, direction)
QUALIFY place <= 50
