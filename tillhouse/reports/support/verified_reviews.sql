-- uses: reviews_clean, unique_orders
WITH last_edits AS (
    SELECT review_id, customer_id, product_id, review_date, rating FROM reviews_clean
    WHERE review_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY review_id
        ORDER BY review_date DESC, customer_id DESC, product_id DESC, rating DESC) = 1
), compared AS (
    SELECT *, (
        SELECT min(o.order_date) FROM unique_orders o JOIN raw_order_items i USING (order_id)
        WHERE o.customer_id = r.customer_id AND i.product_id = r.product_id) AS first_ordered
    FROM last_edits r
)
SELECT *, coalesce(first_ordered <= review_date, false) AS is_verified FROM compared
