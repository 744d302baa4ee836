-- uses: product_categories
WITH uses_of_terms AS (
    SELECT category, lower(trim(sentiment, ' ')) = 'negative' AS is_negative,
           unnest(list_distinct(regexp_extract_all(lower(review_text), '\pL+'))) AS term
    FROM (SELECT DISTINCT * FROM raw_reviews WHERE sentiment IS NOT NULL)
    LEFT JOIN product_categories USING (product_id)
), terms AS (
    SELECT category, term, count(*) AS review_count,
           count(*) FILTER (is_negative) AS negative_count,
           negative_count / review_count AS negative_share
    FROM uses_of_terms GROUP BY category, term
)
SELECT category,
       row_number() OVER (
           PARTITION BY category ORDER BY negative_share DESC, negative_count DESC, term
       )::INT AS term_rank,
       term, review_count, negative_count, negative_share
FROM terms
WHERE negative_count >= 3
QUALIFY term_rank <= 20
