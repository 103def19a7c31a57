with penalty as (
    select to_hours(24 * try_cast(trim(setting_value) as integer)) as bar from settings
    where setting_key = 'overdue_penalty_days' and setting_type = 'integer' and try_cast(trim(setting_value) as integer) >= 1
), late as (
    select user_id, actual_return_date as back, bar from loans, penalty where actual_return_date > return_date
), marked as (
    select *, coalesce(back > lag(back) over (partition by user_id order by back) + bar, true) as begins from late
), numbered as (
    select *, sum(begins::int) over (partition by user_id order by back rows unbounded preceding) as period from marked
), periods as (
    select user_id, min(back) as barred_from, max(back + bar) as barred_until, count(*) as late_returns
    from numbered group by user_id, period
)
select *, (
    select count(*) from loans l
    where l.user_id = p.user_id and l.loan_date >= p.barred_from and l.loan_date < p.barred_until
) as loans_meanwhile
from periods p
