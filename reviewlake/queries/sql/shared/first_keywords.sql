SELECT _row_id, arg_min(keyword, position) AS keyword, arg_min(side, position) AS side
FROM review_words JOIN keywords ON word = keyword
GROUP BY _row_id
