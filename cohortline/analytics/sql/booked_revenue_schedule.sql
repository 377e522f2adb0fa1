-- Monthly revenue and backlog, from every single instalment.
WITH terms AS (
    SELECT date_trunc('month', reservation_date)::DATE AS first_month, duration_months, amount,
           (amount::DECIMAL(20, 2) * 100)::BIGINT // duration_months * 0.01 AS even_part,
           unnest(range(duration_months))::INTEGER AS elapsed
    FROM reservations
    WHERE reservation_date NOTNULL AND amount NOTNULL AND duration_months BETWEEN 1 AND 120
), instalments AS (
    SELECT *, (first_month + to_months(elapsed))::DATE AS due,
           if(elapsed = duration_months - 1, amount - even_part * elapsed, even_part) AS part
    FROM terms
), months AS (
    SELECT due AS revenue_month, count(*) AS running_reservations, sum(part) AS revenue,
           coalesce(sum(amount) FILTER (elapsed = 0), 0) AS new_amount
    FROM instalments GROUP BY due
)
SELECT *,
       (SELECT coalesce(sum(part), 0) FROM instalments
        WHERE first_month <= revenue_month AND due > revenue_month) AS backlog
FROM months
