SELECT unnest(['excellent', 'amazing', 'love', 'perfect', 'beautiful', 'great', 'fantastic'])
    AS keyword, 'positive' AS side
UNION ALL
SELECT unnest(['disappointed', 'poor', 'terrible', 'awful', 'broken', 'bad', 'worst']), 'negative'
