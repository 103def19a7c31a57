SELECT * FROM loans
WHERE loan_date >= CAST(DATE '$lo' AS TIMESTAMPTZ) AND loan_date <= CAST(DATE '$hi' AS TIMESTAMPTZ)
