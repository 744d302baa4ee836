-- uses: products_clean
WITH last_edits AS (
    SELECT product_id, if(rating BETWEEN 1 AND 5, rating, NULL) AS stars,
           lower(trim(sentiment, ' ')) AS label
    FROM raw_reviews
    WHERE review_id IS NOT NULL AND product_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY review_id
        ORDER BY review_date DESC, product_id DESC, rating DESC, sentiment DESC) = 1
)
SELECT product_id, count(*) AS review_count, count(stars) AS rated_count, avg(stars) AS mean_rating,
       count(*) FILTER (label = 'positive') AS positive,
       count(*) FILTER (label = 'neutral') AS neutral,
       count(*) FILTER (label = 'negative') AS negative,
       (SELECT max(rating) FROM products_clean p WHERE p.product_id = r.product_id)
           AS catalogue_rating
FROM last_edits r
GROUP BY product_id
