-- One row per email element of every current customer, text unchanged.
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
)
select id as customer_id, e->>'$.id' as email_id, e->>'$.email' as email, e->>'$.status' as status
from (select id, unnest(doc->'$.emails[*]') as e from cur)
