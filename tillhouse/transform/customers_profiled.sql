-- uses: stated_customers
SELECT * REPLACE (
    coalesce(gender, if(md5(customer_id::VARCHAR) < '8', 'Male', 'Female')) AS gender)
FROM stated_customers
