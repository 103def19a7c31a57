SELECT * FROM loans WHERE loan_date >= TIMESTAMPTZ '$as_of+00' - INTERVAL 30 DAY
