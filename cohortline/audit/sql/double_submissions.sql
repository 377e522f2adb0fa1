-- Reservations that agree in everything but their id.
SELECT user_id, listing_id, reservation_date, duration_months, amount,
       min(reservation_id) AS first_reservation_id, count(*) - 1 AS surplus_reservations,
       sum(amount) - amount AS surplus_amount
FROM reservations
WHERE user_id NOTNULL AND listing_id NOTNULL AND reservation_date NOTNULL
GROUP BY 1, 2, 3, 4, 5
HAVING count(*) > 1
