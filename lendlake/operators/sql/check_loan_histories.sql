with events_once as (
    select distinct on (id) * from loan_history where changed_at is not null
), filled as (
    select *, last_value(new_status ignore nulls) over (
        partition by loan_id order by changed_at, id rows between unbounded preceding and 1 preceding
    ) as status_before
    from events_once
), per_loan as (
    select loan_id, count(*) as events,
        count(*) filter (old_status is distinct from status_before) as breaks,
        first(id order by changed_at, id) filter (old_status is distinct from status_before) as first_break,
        last(new_status order by changed_at, id) filter (new_status is not null) as history_status
    from filled group by loan_id
)
select p.*, l.status as loan_status, coalesce(p.history_status = l.status, false) as agrees
from per_loan p left join loans l on l.id = p.loan_id
