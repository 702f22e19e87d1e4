-- Current customer documents typed into one row each, with source order statistics.
with cur as (
    select id, fetched_at, doc from (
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
select id as customer_id,
       doc->>'$.honorific' as honorific,
       doc->>'$.firstName' as first_name,
       doc->>'$.lastName' as last_name,
       try_cast(doc->>'$.birthDate' as date) as birth_date,
       doc->>'$.city' as city,
       doc->>'$.stateCode' as state_code,
       doc->>'$.zipCode' as zip_code,
       doc->>'$.emailMarketingStatus' as email_marketing_status,
       try_cast(doc->>'$.hasAccount' as boolean) as has_account,
       timezone('America/Los_Angeles', try_cast(doc->>'$.createdAt' as timestamptz)) as created_at,
       timezone('America/Los_Angeles', try_cast(doc->>'$.updatedAt' as timestamptz)) as updated_at,
       try_cast(doc->'$.orderInformation'->>'$.orderCount' as integer) as order_count,
       try_cast(doc->'$.orderInformation'->>'$.lifetimeValue' as bigint) as lifetime_value,
       try_cast(doc->'$.orderInformation'->>'$.grossProfit' as bigint) as gross_profit,
       doc->'$.orderInformation'->>'$.acquisitionChannel' as acquisition_channel,
       doc->'$.metaData'->>'$."no-charge-guest-type"' as no_charge_guest_type,
       fetched_at as load_ts
from cur
