with counted as (
    select record_id as product_id, changed_at, id,
        action <> 'DELETE' and try_cast(json_extract(new_data, '$$.stock') as hugeint) <= 0 as sold_out
    from incremental_backup
    where table_name = 'products' and changed_at is not null and (
        action = 'DELETE'
        or (json_valid(new_data) and json_type(new_data) = 'OBJECT'
            and json_type(new_data, '$$.stock') in ('BIGINT', 'UBIGINT', 'HUGEINT'))
    )
), switches as (
    select *, sold_out is distinct from lag(sold_out, 1, false) over (partition by product_id order by changed_at, id) as switched
    from counted
), periods as (
    select product_id, changed_at as sold_out_at, sold_out,
        lead(changed_at) over (partition by product_id order by changed_at, id) as back_at
    from switches where switched
)
select product_id, sold_out_at, back_at, (
    select count(*) from reservations r
    where r.product_id = p.product_id and r.reservation_date >= p.sold_out_at
        and (p.back_at is null or r.reservation_date < p.back_at)
) as reservations
from periods p where sold_out and (back_at is null or back_at > sold_out_at)
