SELECT id,
       CASE WHEN status = 'pending' AND reservation_date < TIMESTAMPTZ '$as_of+00' - INTERVAL 24 HOUR
            THEN 'expired' ELSE status END AS status,
       coalesce(status = 'pending' AND reservation_date < TIMESTAMPTZ '$as_of+00' - INTERVAL 24 HOUR, false) AS changed
FROM reservations
