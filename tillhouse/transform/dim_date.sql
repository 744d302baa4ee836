SELECT strftime(d, '%Y%m%d')::INT AS date_key, d::DATE AS date, day(d)::INT AS day,
       dayname(d) AS day_name, month(d)::INT AS month, monthname(d) AS month_name,
       year(d)::INT AS year, week(d)::INT AS week_of_year, isodow(d)::INT AS day_of_week,
       isodow(d) > 5 AS is_weekend
FROM generate_series(DATE '2020-01-01', DATE '2025-12-31', INTERVAL 1 DAY) AS days(d)
