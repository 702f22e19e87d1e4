-- Purchase recency over all paid lines, and twelve-month and lifetime wine metrics, per customer.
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
lines as (
    select order_id, customer_id, paid_date,
           it->>'$.type' as item_type,
           coalesce(try_cast(it->>'$.quantity' as integer), 0) as quantity,
           coalesce(try_cast(it->>'$.price' as bigint), 0) as price
    from items
    where customer_id is not null and paid_date is not null
),
wine as (
    select *, price * quantity as subtotal_cents
    from lines where item_type = 'Wine'
),
recency as (
    select customer_id, min(paid_date) as first_purchase_date, max(paid_date) as last_purchase_date
    from lines group by customer_id
),
w as (
    select customer_id,
           count(distinct case when paid_date >= date '2024-03-15' then order_id end) as orders_12m,
           sum(case when paid_date >= date '2024-03-15' then subtotal_cents end) as revenue_12m,
           count(distinct order_id) as lifetime_orders,
           sum(subtotal_cents) as lifetime_revenue,
           sum(quantity) as lifetime_units,
           sum(price) as price_sum,
           count(price) as price_n
    from wine group by customer_id
),
-- Integer ratios rounded half away from zero, as exact decimal arithmetic does.
m as (
    select *,
           case when revenue_12m <> 0 and orders_12m <> 0
                then sign(revenue_12m) * ((2 * abs(revenue_12m) + orders_12m) // (2 * orders_12m)) end as aov_cents,
           case when lifetime_units <> 0 and lifetime_orders <> 0
                then sign(lifetime_units) * ((200 * abs(lifetime_units) + lifetime_orders) // (2 * lifetime_orders)) end as upo_hundredths,
           case when price_sum <> 0 and price_n <> 0
                then sign(price_sum) * ((2 * abs(price_sum) + price_n) // (2 * price_n)) end as avg_price_cents
    from w
)
select r.customer_id, r.first_purchase_date, r.last_purchase_date,
       cast(date '2025-03-15' - r.last_purchase_date as integer) as recency_days,
       coalesce(m.orders_12m, 0) as orders_12m,
       cast(m.revenue_12m as decimal(18,0)) / 100 as revenue_12m,
       cast(m.aov_cents as decimal(18,0)) / 100 as aov_12m,
       coalesce(m.lifetime_orders, 0) as lifetime_orders,
       cast(m.lifetime_revenue as decimal(18,0)) / 100 as lifetime_revenue,
       m.lifetime_units,
       cast(m.upo_hundredths as decimal(18,0)) / 100 as units_per_order,
       cast(m.avg_price_cents as decimal(18,0)) / 100 as avg_unit_price
from recency r
left join m on m.customer_id = r.customer_id
