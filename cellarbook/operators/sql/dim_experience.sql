-- Distinct experience names of the current reservations with their attribution.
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
names as (
    select distinct doc->>'$.experience.name' as experience_name from cur
    where doc->>'$.experience.name' is not null
)
select n.experience_name, a.attribution, a.attribution is not null as is_attributed
from names n left join experience_attribution a on a.experience = n.experience_name
