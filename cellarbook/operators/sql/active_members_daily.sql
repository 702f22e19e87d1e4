-- Memberships active on each day from 2023-07-01 to 2025-03-15, by a plain interval join.
with parsed as (
    select id, fetched_at, position,
           case when json_valid(data) and json_type(data) = 'OBJECT' then data::json end as doc
    from membership_feed
),
cur as (
    select id, doc from parsed
    where id is not null and id not in ('', 'None') and doc is not null
    qualify row_number() over (
        partition by id
        order by fetched_at desc, position desc,
                 (try_cast(doc->>'$.updatedAt' as timestamptz)) is null desc,
                 try_cast(doc->>'$.updatedAt' as timestamptz) desc) = 1
),
m as (
    select doc->>'$.status' as status,
           cast(timezone('America/Los_Angeles', try_cast(doc->>'$.signupDate' as timestamptz)) as date) as s,
           cast(timezone('America/Los_Angeles', try_cast(doc->>'$.cancelDate' as timestamptz)) as date) as c
    from cur
),
days as (
    select cast(d as date) as activity_date
    from generate_series(date '2023-07-01', date '2025-03-15', interval 1 day) t(d)
)
select activity_date,
       count(m.s)::bigint as active_members
from days
left join m on m.s <= activity_date and (m.c is null or m.c > activity_date)
           and not (m.status = 'Cancelled' and m.c is null)
group by activity_date
