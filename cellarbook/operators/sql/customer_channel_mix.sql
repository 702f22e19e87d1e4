-- Orders per channel and delivery method per customer, with the preferred ones.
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
),
per as (
    select doc->>'$.customerId' as customer_id,
           count(*) filter (where doc->>'$.channel' = 'POS') as pos_orders,
           count(*) filter (where doc->>'$.channel' = 'Club') as club_orders,
           count(*) filter (where doc->>'$.channel' = 'Web') as web_orders,
           count(*) filter (where doc->>'$.channel' = 'Inbound') as inbound_orders,
           count(*) filter (where doc->>'$.orderDeliveryMethod' = 'Pickup') as pickup_orders,
           count(*) filter (where doc->>'$.orderDeliveryMethod' = 'Carry Out') as carry_out_orders,
           count(*) filter (where doc->>'$.orderDeliveryMethod' = 'Ship') as ship_orders,
           count(*) filter (where doc->>'$.paymentStatus' = 'Paid') as paid_orders
    from cur
    where doc->>'$.customerId' is not null
    group by 1
)
select *,
    case when pos_orders > club_orders + web_orders + inbound_orders then 'POS'
         when club_orders > pos_orders + web_orders + inbound_orders then 'Club'
         when web_orders > pos_orders + club_orders + inbound_orders then 'Web'
         when inbound_orders > pos_orders + club_orders + web_orders then 'Inbound'
         when pos_orders + club_orders + web_orders + inbound_orders > 0 then 'Multi-Channel'
         else 'Unknown' end as preferred_channel,
    case when pickup_orders > carry_out_orders + ship_orders then 'Pickup'
         when carry_out_orders > pickup_orders + ship_orders then 'Carry Out'
         when ship_orders > pickup_orders + carry_out_orders then 'Ship'
         when pickup_orders + carry_out_orders + ship_orders > 0 then 'Multi-Delivery'
         else 'Unknown' end as preferred_delivery
from per
