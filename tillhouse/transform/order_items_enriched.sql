-- uses: exact_lines
SELECT * REPLACE (total_amount::DOUBLE AS total_amount, net_amount::DOUBLE AS net_amount)
FROM exact_lines
