-- Daily order totals by local paid date over the current orders; unpaid orders form the NULL group.
with parsed as (
    select id, fetched_at, position,
           case when json_valid(data) and json_type(data) = 'OBJECT' then data::json end as doc
    from order_feed
),
cur as (
    select id, doc from parsed
    where id is not null and id not in ('', 'None') and doc is not null
    qualify row_number() over (
        partition by id
        order by fetched_at desc, position desc,
                 (try_cast(doc->>'$.updatedAt' as timestamptz)) is null desc,
                 try_cast(doc->>'$.updatedAt' as timestamptz) desc) = 1
)
select
    cast(timezone('America/Los_Angeles', try_cast(doc->>'$.orderPaidDate' as timestamptz)) as date) as order_date,
    cast(sum(coalesce(try_cast(doc->>'$.total' as bigint), 0)) / 100.0 as decimal(18,2)) as total_sales,
    cast(sum(coalesce(try_cast(doc->>'$.subTotal' as bigint), 0)) / 100.0 as decimal(18,2)) as total_subtotal,
    count(distinct id) as order_count
from cur
group by 1
