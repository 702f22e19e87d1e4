-- Fiscal-year-to-date quantities sold to house accounts, by customer, product and SKU.
with ccur as (
    select id, doc from (
        select id, fetched_at, position,
               case when json_valid(data) and json_type(data) = 'OBJECT' then data::json end as doc
        from customer_feed
    )
    where id is not null and id not in ('', 'None') and doc is not null
    qualify row_number() over (
        partition by id
        order by fetched_at desc, position desc,
                 (try_cast(doc->>'$.updatedAt' as timestamptz)) is null desc,
                 try_cast(doc->>'$.updatedAt' as timestamptz) desc) = 1
),
house as (
    select c.id as customer_id, c.doc->>'$.firstName' as first_name, c.doc->>'$.lastName' as last_name,
           e.email
    from ccur c
    join (
        select id, min(e->>'$.email') as email
        from (select id, unnest(doc->'$.emails[*]') as e from ccur)
        group by id
    ) e on e.id = c.id
    where e.email like '%@nocount.com'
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
lines as (
    select doc->>'$.customerId' as customer_id,
           timezone('America/Los_Angeles', try_cast(doc->>'$.orderPaidDate' as timestamptz)) as paid_at,
           it->>'$.productTitle' as product_title,
           it->>'$.sku' as sku,
           coalesce(try_cast(it->>'$.quantity' as integer), 0) as quantity
    from (select doc, unnest(doc->'$.items[*]') as it from cur)
)
select h.email, h.first_name, h.last_name, l.product_title, l.sku, sum(l.quantity) as quantity
from lines l
join house h on h.customer_id = l.customer_id
where l.paid_at >= timestamp '2024-07-01 00:00:00' and l.paid_at < timestamp '2025-03-15 00:00:00'
group by h.email, h.first_name, h.last_name, l.product_title, l.sku
