-- Order fact: every current order keyed by its local paid date, amounts in currency.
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
)
select id as order_id,
       try_cast(doc->>'$.orderNumber' as bigint) as order_number,
       doc->>'$.customerId' as customer_id,
       cast(timezone('America/Los_Angeles', try_cast(doc->>'$.orderPaidDate' as timestamptz)) as date) as order_date_key,
       doc->>'$.channel' as channel,
       doc->>'$.orderDeliveryMethod' as delivery_method,
       doc->>'$.externalOrderVendor' as external_order_vendor,
       doc->>'$.paymentStatus' as payment_status,
       doc->>'$.fulfillmentStatus' as fulfillment_status,
       cast(coalesce(try_cast(doc->>'$.subTotal' as bigint), 0) / 100.0 as decimal(18,2)) as subtotal,
       cast(coalesce(try_cast(doc->>'$.shipTotal' as bigint), 0) / 100.0 as decimal(18,2)) as shipping,
       cast(coalesce(try_cast(doc->>'$.taxTotal' as bigint), 0) / 100.0 as decimal(18,2)) as tax,
       cast(coalesce(try_cast(doc->>'$.tipTotal' as bigint), 0) / 100.0 as decimal(18,2)) as tip,
       cast(coalesce(try_cast(doc->>'$.total' as bigint), 0) / 100.0 as decimal(18,2)) as order_total,
       cast(coalesce(try_cast(doc->>'$.totalAfterTip' as bigint), 0) / 100.0 as decimal(18,2)) as total_after_tip
from cur
