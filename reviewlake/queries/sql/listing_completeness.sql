WITH seen AS (
    SELECT listing_id, count(*) AS pages_read, max(total) AS announced, list(page) AS numbers
    FROM last_readable_pages GROUP BY listing_id
), contents AS (
    SELECT listing_id, count(*) AS review_rows, count(DISTINCT url) AS distinct_urls
    FROM last_readable_pages JOIN page_reviews USING (fetch_id) GROUP BY listing_id
)
SELECT listing_id, fetches, coalesce(pages_read, 0) AS pages_read, announced AS announced_pages,
    if(announced >= 1, announced
        - len(list_filter(numbers, lambda n: n BETWEEN 1 AND announced)), 0)
        AS missing_pages,
    list_min(list_filter(
        range(1, pages_read + 2), lambda n: n <= announced AND NOT list_contains(numbers, n)
    )) AS first_missing_page,
    coalesce(review_rows, 0) AS review_rows, coalesce(distinct_urls, 0) AS distinct_urls
FROM (SELECT listing_id, count(*) AS fetches FROM review_pages GROUP BY listing_id)
LEFT JOIN seen USING (listing_id)
LEFT JOIN contents USING (listing_id)
