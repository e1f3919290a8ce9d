-- Buyers who order again, by month of their first order and months passed since.
WITH active AS (
    SELECT DISTINCT O_CUSTKEY, date_trunc('month', TRY_CAST(NULLIF(regexp_extract(
        O_ORDERDATE, '^\s*(\d{4}-\d{2}-\d{2})\s*$', 1), '') AS DATE)) AS month
    FROM raw_orders WHERE O_CUSTKEY IS NOT NULL
), firsts AS (
    SELECT O_CUSTKEY, min(month) AS first FROM active WHERE month IS NOT NULL GROUP BY O_CUSTKEY
), cohorts AS (
    SELECT first, count(*) AS cohort_buyers FROM firsts GROUP BY first
)
SELECT strftime(first, '%Y-%m') AS first_month, date_diff('month', first, month) AS months_later,
    count(*) AS buyers, cohort_buyers, count(*) / cohort_buyers AS share
FROM active JOIN firsts USING (O_CUSTKEY) JOIN cohorts USING (first)
WHERE month IS NOT NULL
GROUP BY first, month, cohort_buyers
