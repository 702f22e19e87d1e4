-- Zero-filled daily visitor and reservation counts over two years, overall and per attribution.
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
),
fact as (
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
),
days as (
    select cast(d as date) as visit_date
    from range(date '2023-03-15', date '2025-03-16', interval 1 day) t(d)
),
per_day as (
    select visit_date,
           count(*) as reservations,
           sum(party_size) as visitors,
           count(party_size) as n_party,
           max(party_size) as max_party,
           min(party_size) as min_party,
           sum(case when attribution = 'Tasting Room' then party_size end) as visitors_tasting_room,
           count(case when attribution = 'Tasting Room' then 1 end) as reservations_tasting_room,
           sum(case when attribution = 'Club' then party_size end) as visitors_club,
           count(case when attribution = 'Club' then 1 end) as reservations_club,
           sum(case when attribution = 'Event' then party_size end) as visitors_event,
           count(case when attribution = 'Event' then 1 end) as reservations_event,
           sum(case when attribution = 'No Pay' then party_size end) as visitors_no_pay,
           count(case when attribution = 'No Pay' then 1 end) as reservations_no_pay,
           sum(case when attribution is null then party_size end) as visitors_unattributed,
           count(case when attribution is null then 1 end) as reservations_unattributed
    from fact group by visit_date
)
select d.visit_date,
       coalesce(p.reservations, 0) as reservations,
       coalesce(p.visitors, 0) as visitors,
       case when p.n_party > 0
            then cast((200 * p.visitors + p.n_party) // (2 * p.n_party) as decimal(18,0)) / 100 end as avg_party,
       coalesce(p.max_party, 0) as max_party,
       coalesce(p.min_party, 0) as min_party,
       coalesce(p.visitors_tasting_room, 0) as visitors_tasting_room,
       coalesce(p.reservations_tasting_room, 0) as reservations_tasting_room,
       coalesce(p.visitors_club, 0) as visitors_club,
       coalesce(p.reservations_club, 0) as reservations_club,
       coalesce(p.visitors_event, 0) as visitors_event,
       coalesce(p.reservations_event, 0) as reservations_event,
       coalesce(p.visitors_no_pay, 0) as visitors_no_pay,
       coalesce(p.reservations_no_pay, 0) as reservations_no_pay,
       coalesce(p.visitors_unattributed, 0) as visitors_unattributed,
       coalesce(p.reservations_unattributed, 0) as reservations_unattributed
from days d
left join per_day p on p.visit_date = d.visit_date
