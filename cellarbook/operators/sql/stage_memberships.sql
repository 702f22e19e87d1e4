-- Current club memberships typed into one row each, with local signup and cancel dates.
with cur as (
    select id, fetched_at, doc from (
        select id, fetched_at, position,
               case when json_valid(data) and json_type(data) = 'OBJECT' then data::json end as doc
        from membership_feed
    )
    where id is not null and id not in ('', 'None') and doc is not null
    qualify row_number() over (
        partition by id
        order by fetched_at desc, position desc,
                 (try_cast(doc->>'$.updatedAt' as timestamptz)) is null desc,
                 try_cast(doc->>'$.updatedAt' as timestamptz) desc) = 1
)
select id as membership_id,
       doc->>'$.customerId' as customer_id,
       doc->>'$.status' as status,
       doc->>'$.clubId' as club_id,
       doc->>'$.clubType' as club_type,
       doc->>'$.orderDeliveryMethod' as delivery_method,
       cast(timezone('America/Los_Angeles', try_cast(doc->>'$.signupDate' as timestamptz)) as date) as signup_date,
       cast(timezone('America/Los_Angeles', try_cast(doc->>'$.cancelDate' as timestamptz)) as date) as cancel_date,
       doc->'$.salesAssociate'->>'$.accountId' as associate_id,
       doc->'$.salesAssociate'->>'$.name' as associate_name,
       coalesce(try_cast(doc->>'$.currentNumberOfShipments' as integer), 0) as shipments,
       doc->>'$.cancellationReason' as cancellation_reason,
       doc->>'$.cancellationComments' as cancellation_comments,
       doc->>'$.acquisitionChannel' as acquisition_channel,
       timezone('UTC', try_cast(doc->>'$.lastProcessedDate' as timestamptz)) as last_processed_at,
       fetched_at as load_ts
from cur
