-- Each reservation with its renter and its listing on the day it was made.
-- uses: user_days, listing_days
SELECT reservation_id, reservation_date,
       renter.snapshot_date AS renter_snapshot_date, renter.state AS renter_state,
       renter.status AS renter_status, listing.snapshot_date AS listing_snapshot_date,
       host_user_id, listing.status AS listing_status, monthly_price
FROM reservations
ASOF LEFT JOIN user_days AS renter
    ON renter.user_id = reservations.user_id AND reservation_date >= renter.snapshot_date
ASOF LEFT JOIN listing_days AS listing
    ON listing.listing_id = reservations.listing_id AND reservation_date >= listing.snapshot_date
