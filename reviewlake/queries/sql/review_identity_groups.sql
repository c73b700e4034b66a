SELECT * FROM review_groups
