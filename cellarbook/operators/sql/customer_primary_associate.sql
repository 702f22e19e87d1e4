-- Per customer, the sales associate named on most of their order lines.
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
items as (
    select id as order_id,
           doc->>'$.customerId' as customer_id,
           cast(timezone('America/Los_Angeles', try_cast(doc->>'$.orderPaidDate' as timestamptz)) as date) as paid_date,
           doc->'$.salesAssociate'->>'$.accountId' as associate_id,
           doc->'$.salesAssociate'->>'$.name' as associate_name,
           unnest(doc->'$.items[*]') as it
    from cur
),
lines as (
    select customer_id, order_id, associate_id, associate_name from items
    where customer_id is not null and associate_id is not null
),
names as (
    select customer_id, associate_name, count(*) as n from lines group by customer_id, associate_name
),
top as (
    select customer_id, associate_name from names
    qualify row_number() over (partition by customer_id order by n desc, associate_name asc nulls last) = 1
)
select l.customer_id,
       count(distinct l.associate_id) as associate_count,
       any_value(t.associate_name) as primary_associate,
       count(distinct l.order_id) as associated_orders
from lines l
join top t on t.customer_id = l.customer_id
group by l.customer_id
