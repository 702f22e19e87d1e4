-- Customer dimension: profile, smallest email, tag titles in array order and lifetime value.
with cur as (
    select id, doc from (
        select id, fetched_at, position,
               case when json_valid(data) and json_type(data) = 'OBJECT' then data::json end as doc
        from customer_feed
    )
    where id is not null and id not in ('', 'None') and doc is not null
    qualify row_number() over (
        partition by id
        order by fetched_at desc, position desc,
                 (try_cast(doc->>'$.updatedAt' as timestamptz)) is null desc,
                 try_cast(doc->>'$.updatedAt' as timestamptz) desc) = 1
),
emails as (
    select id, min(e->>'$.email') as primary_email
    from (select id, unnest(doc->'$.emails[*]') as e from cur)
    group by id
),
tags as (
    select id, string_agg(t->>'$.title', ', ' order by pos) as tags
    from (
        select id, unnest(doc->'$.tags[*]') as t,
               unnest(range(cast(coalesce(json_array_length(doc->'$.tags'), 0) as bigint))) as pos
        from cur
    )
    group by id
)
select c.id as customer_id,
       c.doc->>'$.firstName' as first_name,
       c.doc->>'$.lastName' as last_name,
       c.doc->>'$.city' as city,
       c.doc->>'$.stateCode' as state_code,
       c.doc->>'$.zipCode' as zip_code,
       coalesce(e.primary_email, '') as primary_email,
       t.tags,
       try_cast(c.doc->'$.orderInformation'->>'$.orderCount' as integer) as order_count,
       cast(try_cast(c.doc->'$.orderInformation'->>'$.lifetimeValue' as bigint) as decimal(18,0)) / 100 as lifetime_value,
       c.doc->'$.metaData'->>'$."no-charge-guest-type"' as no_charge_guest_type,
       try_cast(c.doc->>'$.hasAccount' as boolean) as has_account
from cur c
left join emails e on e.id = c.id
left join tags t on t.id = c.id
