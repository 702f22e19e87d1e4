-- Next fetch watermark of each commerce entity: latest fetch time of a row with a usable id.
with w as (
    select 'orders' as entity, max(fetched_at) as watermark from order_feed where id is not null and id not in ('', 'None')
    union all
    select 'customers', max(fetched_at) from customer_feed where id is not null and id not in ('', 'None')
    union all
    select 'clubMemberships', max(fetched_at) from membership_feed where id is not null and id not in ('', 'None')
    union all
    select 'products', max(fetched_at) from product_feed where id is not null and id not in ('', 'None')
)
select entity, watermark,
       entity = 'products' or watermark is null as full_load,
       cast(timezone('UTC', watermark) as date) as since_date
from w
