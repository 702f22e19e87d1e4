-- Lifetime order count, order total and latest paid date per current customer.
with parsed as (
    select 'o' as kind, id, fetched_at, position,
           case when json_valid(data) and json_type(data) = 'OBJECT' then data::json end as doc
    from order_feed
    union all
    select 'c', id, fetched_at, position,
           case when json_valid(data) and json_type(data) = 'OBJECT' then data::json end
    from customer_feed
),
cur as (
    select kind, id, doc from parsed
    where id is not null and id not in ('', 'None') and doc is not null
    qualify row_number() over (
        partition by kind, id
        order by fetched_at desc, position desc,
                 (try_cast(doc->>'$.updatedAt' as timestamptz)) is null desc,
                 try_cast(doc->>'$.updatedAt' as timestamptz) desc) = 1
),
orders as (
    select id as order_id, doc->>'$.customerId' as customer_id,
           cast(timezone('America/Los_Angeles', try_cast(doc->>'$.orderPaidDate' as timestamptz)) as date) as paid,
           coalesce(try_cast(doc->>'$.total' as bigint), 0) as total
    from cur where kind = 'o'
)
select c.id as customer_id,
       count(o.order_id) as order_count,
       cast(sum(o.total) / 100.0 as decimal(18,2)) as lifetime_total,
       max(o.paid) as last_order_date
from cur c
left join orders o on o.customer_id = c.id
where c.kind = 'c'
group by c.id
