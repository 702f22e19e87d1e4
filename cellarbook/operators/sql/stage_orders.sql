-- Current order documents typed into one row each: local times, cent totals and flags.
with cur as (
    select id, fetched_at, doc from (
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
refunds as (
    select id, min_by(l->>'$.orderId', pos) as refund_order_id
    from (
        select id, unnest(doc->'$.linkedOrders[*]') as l,
               unnest(range(cast(coalesce(json_array_length(doc->'$.linkedOrders'), 0) as bigint))) as pos
        from cur
    )
    where l->>'$.purchaseType' = 'Refund'
    group by id
)
select c.id as order_id,
       try_cast(doc->>'$.orderNumber' as bigint) as order_number,
       doc->>'$.customerId' as customer_id,
       timezone('America/Los_Angeles', try_cast(doc->>'$.orderSubmittedDate' as timestamptz)) as submitted_at,
       timezone('America/Los_Angeles', try_cast(doc->>'$.orderPaidDate' as timestamptz)) as paid_at,
       timezone('America/Los_Angeles', try_cast(doc->>'$.orderFulfilledDate' as timestamptz)) as fulfilled_at,
       timezone('America/Los_Angeles', try_cast(doc->>'$.createdAt' as timestamptz)) as created_at,
       timezone('America/Los_Angeles', try_cast(doc->>'$.updatedAt' as timestamptz)) as updated_at,
       doc->>'$.channel' as channel,
       doc->>'$.orderDeliveryMethod' as delivery_method,
       doc->>'$.externalOrderVendor' as external_order_vendor,
       doc->>'$.paymentStatus' as payment_status,
       doc->>'$.fulfillmentStatus' as fulfillment_status,
       coalesce(try_cast(doc->>'$.subTotal' as bigint), 0) as subtotal,
       coalesce(try_cast(doc->>'$.shipTotal' as bigint), 0) as ship_total,
       coalesce(try_cast(doc->>'$.taxTotal' as bigint), 0) as tax_total,
       coalesce(try_cast(doc->>'$.tipTotal' as bigint), 0) as tip_total,
       coalesce(try_cast(doc->>'$.total' as bigint), 0) as total,
       coalesce(try_cast(doc->>'$.totalAfterTip' as bigint), 0) as total_after_tip,
       doc->'$.shipTo'->>'$.stateCode' as ship_to_state,
       doc->'$.fulfillments[0]'->>'$.id' as first_fulfillment_id,
       r.refund_order_id,
       doc->'$.salesAssociate'->>'$.accountId' as associate_id,
       doc->'$.salesAssociate'->>'$.name' as associate_name,
       doc->'$.metaData'->>'$."tasting-lounge"' as tasting_lounge,
       doc->'$.metaData'->>'$."event-fee-or-wine"' as event_fee_or_wine,
       doc->'$.metaData'->>'$."event-specific-sale"' as event_specific_sale,
       doc->'$.metaData'->>'$."event-revenue-relization-date"' as realization_date,
       c.fetched_at as load_ts
from cur c
left join refunds r on r.id = c.id
