with free as (
    select p.id as product_id, p.stock - count(r.id) as free
    from products p left join reservations r
        on r.product_id = p.id and r.status = 'confirmed' and r.pickup_date >= timestamptz '$as_of+00'
    group by p.id, p.stock
), sorted as (
    select r.id, r.product_id, r.reservation_date, f.free, case
        when r.reservation_date < timestamptz '$as_of+00' - interval 24 hours or r.pickup_date < timestamptz '$as_of+00' then 'expired'
        when f.free is null or r.user_id not in (select id from users) then 'unknown'
        else 'served' end as fate
    from reservations r left join free f using (product_id)
    where r.status = 'pending'
), placed as (
    select *, row_number() over (partition by product_id, fate order by reservation_date, id) as place from sorted
)
select id, product_id,
    case when fate <> 'served' then fate when place <= free then 'confirmed' else 'waiting' end as decision,
    case when fate = 'served' and place > free then place - greatest(free, 0) end as queue_place
from placed
