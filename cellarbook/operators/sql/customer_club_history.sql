-- Club membership history and engagement label of every current customer.
with parsed as (
    select 'c' as kind, id, fetched_at, position,
           case when json_valid(data) and json_type(data) = 'OBJECT' then data::json end as doc
    from customer_feed
    union all
    select 'm', id, fetched_at, position,
           case when json_valid(data) and json_type(data) = 'OBJECT' then data::json end
    from membership_feed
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
m as (
    select doc->>'$.customerId' as customer_id,
           doc->>'$.status' as status,
           cast(timezone('America/Los_Angeles', try_cast(doc->>'$.signupDate' as timestamptz)) as date) as signup,
           cast(timezone('America/Los_Angeles', try_cast(doc->>'$.cancelDate' as timestamptz)) as date) as cancel,
           coalesce(try_cast(doc->>'$.currentNumberOfShipments' as integer), 0) as shipments
    from cur where kind = 'm'
),
per as (
    select customer_id,
           count(*) as memberships,
           count(case when signup <= date '2025-03-15'
                           and (cancel is null or cancel > date '2025-03-15')
                           and not (status = 'Cancelled' and cancel is null) then 1 end) as active_memberships,
           min(signup) as first_signup,
           max(signup) as last_signup,
           max(cancel) as last_cancel,
           max(shipments) as max_shipments
    from m group by customer_id
)
select c.id as customer_id,
       coalesce(p.memberships, 0) as memberships,
       coalesce(p.active_memberships, 0) as active_memberships,
       p.first_signup, p.last_signup, p.last_cancel, p.max_shipments,
       case when p.active_memberships > 0 then 'Active Member'
            when p.memberships > 0 then 'Former Member'
            else 'Non-Member' end as club_engagement
from cur c
left join per p on p.customer_id = c.id
where c.kind = 'c'
