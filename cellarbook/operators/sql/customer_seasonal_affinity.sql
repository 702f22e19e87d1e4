-- Seasonal buying labels per customer from the months and colours of wine bought.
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
    select i.customer_id, s.varietal, month(i.paid_date) as m,
           case when s.wine_type in ('Red', 'White', 'Rosé', 'Sparkling') then s.wine_type else 'Unknown' end as color,
           coalesce(try_cast(i.it->>'$.price' as bigint), 0) * coalesce(try_cast(i.it->>'$.quantity' as integer), 0) as cents
    from items i
    left join by_sku s on s.sku = i.it->>'$.sku'
    where i.customer_id is not null and i.paid_date is not null and i.it->>'$.type' = 'Wine'
),
flags as (
    select customer_id,
           bool_or(color = 'Rosé' and m between 5 and 8) as summer_rose,
           bool_or(color = 'White' and m between 5 and 8) as summer_whites,
           bool_or(color = 'Red' and (m >= 10 or m <= 2)) as winter_reds,
           bool_or(color = 'Sparkling' and (m >= 11 or m = 1)) as holiday_sparkling,
           bool_or(color = 'Sparkling' and m = 2) as valentine_sparkling,
           bool_or(color = 'White' and m between 3 and 5) as spring_whites,
           bool_or(color = 'Red' and m between 9 and 11) as fall_reds,
           bool_or(m in (12, 1, 2)) and bool_or(m between 3 and 5)
               and bool_or(m between 6 and 8) and bool_or(m between 9 and 11) as year_round
    from wine where color <> 'Unknown' group by customer_id
),
customers as (select distinct customer_id from wine)
select c.customer_id,
       concat_ws(', ',
                 case when summer_rose then 'Summer Rosé' end,
                 case when summer_whites then 'Summer Whites' end,
                 case when winter_reds then 'Holiday/Winter Reds' end,
                 case when holiday_sparkling then 'Holiday Sparkling' end,
                 case when valentine_sparkling then 'Valentine''s Sparkling' end,
                 case when spring_whites then 'Spring Whites' end,
                 case when fall_reds then 'Fall Reds' end,
                 case when year_round then 'Year-Round Buyer' end) as seasonal_affinity
from customers c
left join flags f on f.customer_id = c.customer_id
