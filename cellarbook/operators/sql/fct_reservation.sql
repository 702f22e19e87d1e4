-- Visits that were not cancelled, with diner, attribution and net revenue after fees.
with parsed as (
    select id, file_name, file_pos,
           case when json_valid(data) and json_type(data) = 'OBJECT' then data::json end as doc
    from reservation_feed
),
cur as (
    select id, doc from parsed
    where doc is not null
    qualify row_number() over (
        partition by id
        order by try_cast(regexp_extract(file_name, '-(\d+)\.json$', 1) as bigint) desc nulls last,
                 file_name desc, file_pos desc) = 1
),
staged as (
    select try_cast(doc->>'$.id' as bigint) as reservation_id,
           try_cast(substr(doc->>'$.dateTime', 1, 19) as timestamp) as reservation_datetime,
           try_cast(doc->>'$.partySize' as integer) as party_size,
           doc->>'$.partyState' as party_state,
           doc->>'$.experience.name' as experience_name,
           try_cast(doc->'$.dinerPatron'->>'$.id' as bigint) as patron_id,
           doc->'$.dinerPatron'->>'$.email' as email,
           doc->'$.dinerPatron'->>'$.firstName' as first_name,
           doc->'$.dinerPatron'->>'$.lastName' as last_name,
           try_cast(doc->>'$.netAmountPaidCents' as bigint) as net_amount_paid,
           coalesce(json_array_length(doc->'$.payment'), 0) as n_payment,
           try_cast(doc->'$.payment[0]'->>'$.tockFeeCents' as bigint) as platform_fee,
           try_cast(doc->'$.payment[0]'->>'$.processorFeeCents' as bigint) as processor_fee
    from cur
),
names as (
    select distinct experience_name from staged where experience_name is not null
),
dim as (
    select n.experience_name, a.attribution
    from names n left join experience_attribution a on a.experience = n.experience_name
)
select s.reservation_id,
       cast(s.reservation_datetime as date) as visit_date,
       s.reservation_datetime,
       s.party_size,
       s.experience_name,
       d.attribution,
       s.patron_id, s.email, s.first_name, s.last_name,
       cast(case when s.n_payment = 0 then s.net_amount_paid
                 else s.net_amount_paid - s.platform_fee - s.processor_fee end as decimal(18,0)) / 100 as final_total
from staged s
left join dim d on d.experience_name = s.experience_name
where s.party_state is not null and s.party_state <> 'CANCELLED'
