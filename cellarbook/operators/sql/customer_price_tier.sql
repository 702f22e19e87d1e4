-- Per customer, the wine price tier carrying the most spend, with each tier's share.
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
wine as (
    select customer_id,
           coalesce(try_cast(it->>'$.price' as bigint), 0) as price,
           coalesce(try_cast(it->>'$.price' as bigint), 0) * coalesce(try_cast(it->>'$.quantity' as integer), 0) as cents
    from items
    where customer_id is not null and paid_date is not null and it->>'$.type' = 'Wine'
),
per as (
    select customer_id,
           sum(case when price < 9500 then cents else 0 end) as value_c,
           sum(case when price >= 9500 and price < 12500 then cents else 0 end) as mid_c,
           sum(case when price >= 12500 and price < 17500 then cents else 0 end) as premium_c,
           sum(case when price >= 17500 then cents else 0 end) as luxury_c,
           sum(cents) as total
    from wine group by customer_id
)
select customer_id,
       cast(case when value_c <> 0 and total <> 0 then cast(sign(value_c) * sign(total) * ((20000 * abs(value_c) + abs(total)) // (2 * abs(total))) as decimal(18,0)) / 10000 end as decimal(10,4)) as value_share,
       cast(case when mid_c <> 0 and total <> 0 then cast(sign(mid_c) * sign(total) * ((20000 * abs(mid_c) + abs(total)) // (2 * abs(total))) as decimal(18,0)) / 10000 end as decimal(10,4)) as mid_share,
       cast(case when premium_c <> 0 and total <> 0 then cast(sign(premium_c) * sign(total) * ((20000 * abs(premium_c) + abs(total)) // (2 * abs(total))) as decimal(18,0)) / 10000 end as decimal(10,4)) as premium_share,
       cast(case when luxury_c <> 0 and total <> 0 then cast(sign(luxury_c) * sign(total) * ((20000 * abs(luxury_c) + abs(total)) // (2 * abs(total))) as decimal(18,0)) / 10000 end as decimal(10,4)) as luxury_share,
       case when luxury_c >= premium_c and luxury_c >= mid_c and luxury_c >= value_c then 'Luxury'
            when premium_c >= mid_c and premium_c >= value_c then 'Premium'
            when mid_c >= value_c then 'Mid'
            else 'Value' end as price_tier
from per
