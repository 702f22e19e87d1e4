-- Line items of the current orders with their order header fields and sales associate.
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
select it->>'$.id' as order_item_id,
       id as order_id,
       doc->>'$.customerId' as customer_id,
       doc->>'$.channel' as channel,
       doc->>'$.orderDeliveryMethod' as delivery_method,
       timezone('America/Los_Angeles', try_cast(doc->>'$.orderPaidDate' as timestamptz)) as paid_at,
       timezone('America/Los_Angeles', try_cast(doc->>'$.orderFulfilledDate' as timestamptz)) as fulfilled_at,
       doc->>'$.externalOrderVendor' as external_order_vendor,
       doc->'$.metaData'->>'$."event-fee-or-wine"' as event_fee_or_wine,
       doc->'$.salesAssociate'->>'$.accountId' as associate_id,
       doc->'$.salesAssociate'->>'$.name' as associate_name,
       it->>'$.productId' as product_id,
       it->>'$.productVariantId' as variant_id,
       it->>'$.sku' as sku,
       it->>'$.type' as item_type,
       it->>'$.productTitle' as product_title,
       coalesce(try_cast(it->>'$.quantity' as integer), 0) as quantity,
       coalesce(try_cast(it->>'$.price' as bigint), 0) as price,
       coalesce(try_cast(it->>'$.originalPrice' as bigint), 0) as original_price,
       coalesce(try_cast(it->>'$.costOfGood' as bigint), 0) as cost_of_good,
       coalesce(try_cast(it->>'$.tax' as bigint), 0) as tax
from (select id, doc, unnest(doc->'$.items[*]') as it from cur)
