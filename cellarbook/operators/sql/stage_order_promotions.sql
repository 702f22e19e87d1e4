-- One row per promotion element applied to a current order, values in cents.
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
       p->>'$.id' as promotion_line_id,
       p->>'$.promotionId' as promotion_id,
       p->>'$.title' as title,
       coalesce(try_cast(p->>'$.productValue' as bigint), 0) as product_value,
       coalesce(try_cast(p->>'$.shippingValue' as bigint), 0) as shipping_value,
       coalesce(try_cast(p->>'$.totalValue' as bigint), 0) as total_value
from (select id, unnest(doc->'$.promotions[*]') as p from cur)
