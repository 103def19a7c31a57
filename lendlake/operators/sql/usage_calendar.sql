WITH base AS (SELECT dayname(loan_date) AS weekday, CAST(hour(loan_date) AS INTEGER) AS hour FROM loans
              WHERE loan_date IS NOT NULL),
cells AS (SELECT weekday, hour, CAST(count(*) AS BIGINT) AS loans FROM base GROUP BY ROLLUP (weekday, hour)),
total AS (SELECT count(*) AS n FROM base)
SELECT weekday, hour, loans,
       CASE WHEN total.n <> 0 THEN CAST((loans * 20000 + total.n) // (2 * total.n) AS DOUBLE) / 100 END AS share
FROM cells, total
