-- Rural-urban market class of every current customer with a usable postal code.
with cur as (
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
kept as (
    select id as customer_id, doc->>'$.zipCode' as zip_code from cur
    where length(trim(doc->>'$.zipCode')) >= 5
)
select k.customer_id,
       substr(k.zip_code, 1, 5) as zip5,
       cast(z.primary_ruca as integer) as primary_ruca,
       case when z.primary_ruca between 1 and 3 then 'Metropolitan'
            when z.primary_ruca between 4 and 6 then 'Micropolitan'
            when z.primary_ruca between 7 and 9 then 'Small Town'
            when z.primary_ruca = 10 then 'Rural' end as ruca_category,
       case when z.primary_ruca between 1 and 3 then 'Major Metro'
            when z.primary_ruca between 4 and 6 then 'Mid-Size Market'
            when z.primary_ruca between 7 and 9 then 'Small Market'
            when z.primary_ruca = 10 then 'Rural Market'
            else 'Unknown Market' end as market_type
from kept k
left join zip_ruca z on z.zip_code = substr(k.zip_code, 1, 5)
