SELECT * REPLACE (make_timestamp(review_date // 1000000000 * 1000000) AS review_date)
FROM raw_reviews
