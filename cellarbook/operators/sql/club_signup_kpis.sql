-- Club signups, cancellations and net change to date on 2025-03-15 against last year.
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
),
p(name, lo, hi, plo, phi) as (
    values ('today', date '2025-03-15', date '2025-03-15', date '2024-03-15', date '2024-03-15'),
           ('wtd', date '2025-03-10', date '2025-03-15', date '2024-03-10', date '2024-03-15'),
           ('mtd', date '2025-03-01', date '2025-03-15', date '2024-03-01', date '2024-03-15'),
           ('fytd', date '2024-07-01', date '2025-03-15', date '2023-07-01', date '2024-03-15')
),
agg as (
    select p.name,
           coalesce(sum(su) filter (where d between lo and hi), 0) as su,
           coalesce(sum(ca) filter (where d between lo and hi), 0) as ca,
           coalesce(sum(su - ca) filter (where d between plo and phi), 0) as prior
    from p cross join ev group by p.name
),
r as (
    select name, su::bigint as su, ca::bigint as ca, (su - ca)::bigint as net, prior::bigint as prior,
           case when prior = 0 then null
                else round(((su - ca) - prior)::decimal(28,6) / abs(prior) * 100, 2)::decimal(10,2) end as pct
    from agg
)
select date '2025-03-15' as report_date,
    max(su) filter (where name = 'today') as today_signups, max(ca) filter (where name = 'today') as today_cancellations,
    max(net) filter (where name = 'today') as today_net, max(prior) filter (where name = 'today') as today_net_prior,
    max(pct) filter (where name = 'today') as today_net_pct,
    max(su) filter (where name = 'wtd') as wtd_signups, max(ca) filter (where name = 'wtd') as wtd_cancellations,
    max(net) filter (where name = 'wtd') as wtd_net, max(prior) filter (where name = 'wtd') as wtd_net_prior,
    max(pct) filter (where name = 'wtd') as wtd_net_pct,
    max(su) filter (where name = 'mtd') as mtd_signups, max(ca) filter (where name = 'mtd') as mtd_cancellations,
    max(net) filter (where name = 'mtd') as mtd_net, max(prior) filter (where name = 'mtd') as mtd_net_prior,
    max(pct) filter (where name = 'mtd') as mtd_net_pct,
    max(su) filter (where name = 'fytd') as fytd_signups, max(ca) filter (where name = 'fytd') as fytd_cancellations,
    max(net) filter (where name = 'fytd') as fytd_net, max(prior) filter (where name = 'fytd') as fytd_net_prior,
    max(pct) filter (where name = 'fytd') as fytd_net_pct
from r
