-- uses: session_rows
SELECT date, year(date)::INT AS year, month(date)::INT AS month, monthname(date) AS month_name,
       weekofyear(date)::INT AS week, dayname(date) AS day_of_week,
       isodow(date) >= 6 AS is_weekend, quarter(date)::INT AS quarter
FROM (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
      FROM session_rows)
