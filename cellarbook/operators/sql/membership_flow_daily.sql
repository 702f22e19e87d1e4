-- Club signups, cancellations and net change per local date over the current memberships.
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
    select cast(timezone('America/Los_Angeles', try_cast(doc->>'$.signupDate' as timestamptz)) as date) as s,
           cast(timezone('America/Los_Angeles', try_cast(doc->>'$.cancelDate' as timestamptz)) as date) as c
    from cur
),
ev as (
    select s as d, 1 as su, 0 as ca from m where s is not null
    union all
    select c, 0, 1 from m where c is not null
)
select d as flow_date, sum(su)::bigint as signups, sum(ca)::bigint as cancellations,
       (sum(su) - sum(ca))::bigint as net_change
from ev group by d
