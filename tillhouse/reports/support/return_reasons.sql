-- uses: returns_refunded, product_categories
WITH labelled AS (
    SELECT category, refund_amount,
           translate(trim(reason, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
               AS label
    FROM returns_refunded LEFT JOIN product_categories USING (product_id)
)
SELECT category, if(label <> '', label, 'unknown') AS reason, count(*) AS return_count,
       coalesce(sum(refund_amount::DECIMAL(18, 2)), 0)::DOUBLE AS refunded,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM labelled
GROUP BY 1, 2
