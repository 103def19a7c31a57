SELECT id AS loan_id, user_id, product_id, return_date,
       CAST(date_diff('day', CAST(return_date AS DATE), DATE '$as_of_date') AS INTEGER) AS days_late
FROM loans WHERE status = 'active' AND return_date < TIMESTAMPTZ '$as_of+00'
