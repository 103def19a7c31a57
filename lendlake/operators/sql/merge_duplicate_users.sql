with recursive marks as (
    select id, 'e' as kind, lower(strip_accents(rtrim(email))) as mark from users where trim(email) <> ''
    union all
    select id, 's', lower(strip_accents(rtrim(student_code))) from users where trim(student_code) <> ''
), links as (
    select distinct a.id as a, b.id as b from marks a join marks b using (kind, mark) where a.id <> b.id
), reached(a, b) as (
    select a, b from links union select r.a, l.b from reached r join links l on r.b = l.a
), kept as (
    select a as user_id, least(a, min(b)) as kept_id from reached group by a
)
select user_id, kept_id, count(*) over (partition by kept_id) as accounts,
    (select count(*) from loans l where l.user_id = kept.user_id) as loans
from kept
