WITH RECURSIVE accounts AS (
    SELECT customer_id,
           translate(trim(COLUMNS(['email', 'name']), ' '),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           TRY_CAST(trim(date_of_birth) AS TIMESTAMP)::DATE AS born
    FROM raw_customers WHERE customer_id IS NOT NULL
), links(one, other) AS (
    SELECT a.customer_id, b.customer_id FROM accounts a JOIN accounts b USING (email)
    WHERE contains(email, '@')
    UNION
    SELECT a.customer_id, b.customer_id FROM accounts a JOIN accounts b USING (name, born)
    WHERE name <> ''
), reachable(customer_id, reached) AS (
    SELECT DISTINCT customer_id, customer_id FROM accounts
    UNION
    SELECT customer_id, other FROM reachable JOIN links ON one = reached
)
SELECT customer_id, min(reached) AS group_id, count(*) AS group_size FROM reachable GROUP BY ALL
