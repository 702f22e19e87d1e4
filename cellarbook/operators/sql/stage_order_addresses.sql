-- Bill-to and ship-to addresses of the current orders, skipping absent, null and empty ones.
with cur as (
    select id, doc from (
        select id, fetched_at, position,
               case when json_valid(data) and json_type(data) = 'OBJECT' then data::json end as doc
        from order_feed
    )
    where id is not null and id not in ('', 'None') and doc is not null
    qualify row_number() over (
        partition by id
        order by fetched_at desc, position desc,
                 (try_cast(doc->>'$.updatedAt' as timestamptz)) is null desc,
                 try_cast(doc->>'$.updatedAt' as timestamptz) desc) = 1
),
addresses as (
    select id, 'bill_to' as address_type, doc->'$.billTo' as a from cur
    union all
    select id, 'ship_to', doc->'$.shipTo' from cur
)
select id as order_id, address_type,
       a->>'$.firstName' as first_name,
       a->>'$.lastName' as last_name,
       a->>'$.company' as company,
       a->>'$.address' as address1,
       a->>'$.address2' as address2,
       a->>'$.city' as city,
       a->>'$.stateCode' as state_code,
       a->>'$.zipCode' as zip_code,
       a->>'$.countryCode' as country_code
from addresses
where json_type(a) = 'OBJECT' and json_keys(a) <> []
