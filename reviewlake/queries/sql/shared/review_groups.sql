WITH RECURSIVE links AS (
    SELECT a._row_id AS one, b._row_id AS other
    FROM bronze_reviews AS a JOIN bronze_reviews AS b USING (url) WHERE url <> ''
    UNION
    SELECT a._row_id, b._row_id
    FROM bronze_reviews AS a JOIN bronze_reviews AS b USING (service__id) WHERE service__id <> ''
), reachable(_row_id, member) AS (
    SELECT _row_id, _row_id FROM bronze_reviews
    UNION
    SELECT _row_id, other FROM reachable JOIN links ON one = member
)
SELECT _row_id, min(member) AS group_id, count(*) AS group_rows FROM reachable GROUP BY _row_id
