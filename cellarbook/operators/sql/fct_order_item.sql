-- Order-line fact: one row per item id, case data looked up by SKU.
with pcur as (
    select id, doc from (
        select id, fetched_at, position,
               case when json_valid(data) and json_type(data) = 'OBJECT' then data::json end as doc
        from product_feed
    )
    where id is not null and id not in ('', 'None') and doc is not null
    qualify row_number() over (
        partition by id
        order by fetched_at desc, position desc,
                 (try_cast(doc->>'$.updatedAt' as timestamptz)) is null desc,
                 try_cast(doc->>'$.updatedAt' as timestamptz) desc) = 1
),
dim as (
    select v->>'$.id' as variant_id,
           id as product_id,
           v->>'$.sku' as sku,
           doc->>'$.title' as product_title,
           doc->>'$.type' as product_type,
           doc->'$.wine'->>'$.type' as wine_type,
           doc->'$.wine'->>'$.varietal' as varietal,
           try_cast(doc->'$.wine'->>'$.vintage' as integer) as vintage,
           try_cast(v->>'$.volumeInML' as integer) as volume_ml,
           try_cast(v->>'$.price' as bigint) as price_cents,
           try_cast(v->>'$.costOfGood' as bigint) as cog_cents,
           coalesce(cs.units_per_case,
                    case when doc->>'$.type' = 'Wine' and try_cast(v->>'$.volumeInML' as integer) = 750 then 12
                         when doc->>'$.type' = 'Wine' and try_cast(v->>'$.volumeInML' as integer) = 1500 then 6
                         else 1 end) as case_size
    from (select id, doc, unnest(doc->'$.variants[*]') as v from pcur)
    left join case_sizes cs on cs.sku = v->>'$.sku'
),
by_sku as (
    select sku, case_size, case when case_size = 1 then 'EA' else 'CS' end as unit, varietal, wine_type
    from dim where sku is not null
    qualify row_number() over (partition by sku order by variant_id asc nulls last, product_id) = 1
),
cur as (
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
items as (
    select id as order_id, doc, unnest(doc->'$.items[*]') as it from cur
),
lines as (
    select it->>'$.id' as order_item_id,
           try_cast(doc->>'$.updatedAt' as timestamptz) as order_updated_at,
           order_id,
           doc->>'$.customerId' as customer_id,
           it->>'$.sku' as sku,
           coalesce(try_cast(it->>'$.quantity' as integer), 0) as quantity,
           coalesce(try_cast(it->>'$.price' as bigint), 0) as price,
           cast(timezone('America/Los_Angeles', try_cast(doc->>'$.orderPaidDate' as timestamptz)) as date) as paid_date,
           cast(timezone('America/Los_Angeles', try_cast(doc->>'$.orderFulfilledDate' as timestamptz)) as date) as fulfilled_date
    from items
)
select l.order_item_id, l.order_id, l.customer_id, l.sku, l.quantity,
       cast(l.price as decimal(18,0)) / 100 as unit_price,
       cast(l.price * l.quantity as decimal(18,0)) / 100 as product_subtotal,
       l.paid_date, l.fulfilled_date,
       cast(s.case_size as integer) as case_size, s.unit, s.varietal, s.wine_type
from lines l
left join by_sku s on s.sku = l.sku
qualify row_number() over (
    partition by l.order_item_id
    order by l.order_updated_at is null desc, l.order_updated_at desc, l.order_id desc,
             l.quantity desc, l.price desc) = 1
