-- Per customer, the varietal and wine colour with the most wine spend, with their shares.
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
all_items as (
    select id as order_id,
           try_cast(doc->>'$.updatedAt' as timestamptz) as order_updated_at,
           doc->>'$.customerId' as customer_id,
           cast(timezone('America/Los_Angeles', try_cast(doc->>'$.orderPaidDate' as timestamptz)) as date) as paid_date,
           unnest(doc->'$.items[*]') as it
    from cur
),
-- An item id counts once: the line of the order updated last.
items as (
    select * from all_items
    qualify row_number() over (
        partition by it->>'$.id'
        order by order_updated_at is null desc, order_updated_at desc, order_id desc,
                 coalesce(try_cast(it->>'$.quantity' as integer), 0) desc,
                 coalesce(try_cast(it->>'$.price' as bigint), 0) desc) = 1
),
pcur as (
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
variants as (
    select v->>'$.sku' as sku, v->>'$.id' as variant_id,
           doc->'$.wine'->>'$.varietal' as varietal, doc->'$.wine'->>'$.type' as wine_type
    from (select doc, unnest(doc->'$.variants[*]') as v from pcur)
),
by_sku as (
    select sku, varietal, wine_type from variants
    where sku is not null
    qualify row_number() over (partition by sku order by variant_id asc nulls last) = 1
),
wine as (
    select i.customer_id, s.varietal,
           case when s.wine_type in ('Red', 'White', 'Rosé', 'Sparkling') then s.wine_type else 'Unknown' end as color,
           coalesce(try_cast(i.it->>'$.price' as bigint), 0) * coalesce(try_cast(i.it->>'$.quantity' as integer), 0) as cents
    from items i
    left join by_sku s on s.sku = i.it->>'$.sku'
    where i.customer_id is not null and i.paid_date is not null and i.it->>'$.type' = 'Wine'
),
customers as (select distinct customer_id from wine),
var as (
    select customer_id, varietal, sum(cents) as cents,
           sum(sum(cents)) over (partition by customer_id) as total
    from wine where varietal is not null group by customer_id, varietal
    qualify row_number() over (partition by customer_id order by sum(cents) desc, varietal asc) = 1
),
col as (
    select customer_id, color, sum(cents) as cents,
           sum(sum(cents)) over (partition by customer_id) as total
    from wine group by customer_id, color
    qualify row_number() over (partition by customer_id order by sum(cents) desc, color asc) = 1
)
select c.customer_id,
       v.varietal as top_varietal,
       cast(case when v.cents <> 0 and v.total <> 0 then cast(sign(v.cents) * sign(v.total) * ((20000 * abs(v.cents) + abs(v.total)) // (2 * abs(v.total))) as decimal(18,0)) / 10000 end as decimal(10,4)) as top_varietal_share,
       k.color as top_color,
       cast(case when k.cents <> 0 and k.total <> 0 then cast(sign(k.cents) * sign(k.total) * ((20000 * abs(k.cents) + abs(k.total)) // (2 * abs(k.total))) as decimal(18,0)) / 10000 end as decimal(10,4)) as top_color_share
from customers c
left join var v on v.customer_id = c.customer_id
left join col k on k.customer_id = c.customer_id
