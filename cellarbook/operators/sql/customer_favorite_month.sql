-- Per customer, the calendar month with the highest wine spend over all years.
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
    select customer_id, month(paid_date) as m,
           coalesce(try_cast(it->>'$.price' as bigint), 0) * coalesce(try_cast(it->>'$.quantity' as integer), 0) as cents
    from items
    where customer_id is not null and paid_date is not null and it->>'$.type' = 'Wine'
),
per_month as (
    select customer_id, m, sum(cents) as cents from wine group by customer_id, m
)
select customer_id, cast(m as integer) as favorite_month,
       cast(cents as decimal(18,0)) / 100 as favorite_month_spend
from per_month
qualify row_number() over (partition by customer_id order by cents desc, m asc) = 1
