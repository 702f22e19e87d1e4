-- Membership holds of the current memberships with UTC date keys and duration (NULL while open).
with cur as (
    select id, doc from (
        select id, fetched_at, position,
               case when json_valid(data) and json_type(data) = 'OBJECT' then data::json end as doc
        from membership_feed
    )
    where id is not null and id not in ('', 'None') and doc is not null
    qualify row_number() over (
        partition by id
        order by fetched_at desc, position desc,
                 (try_cast(doc->>'$.updatedAt' as timestamptz)) is null desc,
                 try_cast(doc->>'$.updatedAt' as timestamptz) desc) = 1
),
holds as (
    select id as membership_id,
           h->>'$.id' as hold_id,
           timezone('UTC', try_cast(h->>'$.startDate' as timestamptz)) as start_at,
           timezone('UTC', try_cast(h->>'$.endDate' as timestamptz)) as end_at,
           h->>'$.holdReason' as hold_reason
    from (select id, unnest(doc->'$.onHolds[*]') as h from cur)
)
select hold_id, membership_id,
       cast(start_at as date) as start_date_key,
       cast(end_at as date) as end_date_key,
       end_at - start_at as hold_duration,
       end_at is null as is_open,
       hold_reason
from holds
