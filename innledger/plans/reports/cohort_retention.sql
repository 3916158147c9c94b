WITH cohorts AS (
    SELECT customer_id, date_trunc('month', min(reservation_date))::DATE AS cohort_month
    FROM reservations JOIN customers USING (customer_id)
    GROUP BY customer_id
), sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY ALL)
SELECT cohort_month, date_diff('month', cohort_month, reservation_date)::INT AS month_offset,
    cohort_size, count(DISTINCT customer_id) AS active_customers, count(*) AS reservation_count,
    count(DISTINCT customer_id) / cohort_size AS retention
FROM reservations JOIN cohorts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY 1, 2, 3
