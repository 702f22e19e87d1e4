-- Current guest profiles typed into one row each: first phone, array lengths, epoch times in seconds.
with parsed as (
    select id, file_name, file_pos,
           case when json_valid(data) and json_type(data) = 'OBJECT' then data::json end as doc
    from guest_feed
),
cur as (
    select id, doc from parsed
    where doc is not null
    qualify row_number() over (
        partition by id
        order by try_cast(regexp_extract(file_name, '-(\d+)\.json$', 1) as bigint) desc nulls last,
                 file_name desc, file_pos desc) = 1
)
select try_cast(doc->>'$.id' as bigint) as guest_id,
       try_cast(doc->>'$.businessGroupId' as integer) as business_group_id,
       doc->'$.patron'->>'$.email' as email,
       doc->'$.patron'->>'$.firstName' as first_name,
       doc->'$.patron'->>'$.lastName' as last_name,
       doc->>'$.optInSource' as opt_in_source,
       try_cast(doc->>'$.isArchived' as boolean) as is_archived,
       doc->'$.phone[0]'->>'$.phone' as first_phone,
       try_cast(doc->'$.day[0]'->>'$.month' as integer) as birthday_month,
       cast(json_array_length(doc->'$.phone') as integer) as n_phone,
       cast(json_array_length(doc->'$.day') as integer) as n_day,
       cast(json_array_length(doc->'$.link') as integer) as n_link,
       cast(json_array_length(doc->'$.patronProfileDietaryRestriction') as integer) as n_dietary,
       cast(json_array_length(doc->'$.patronProfileHospitalityPreference') as integer) as n_hospitality,
       cast(json_array_length(doc->'$.attribute') as integer) as n_attribute,
       cast(json_array_length(doc->'$.businessGuestProfile') as integer) as n_business_profile,
       cast(json_array_length(doc->'$.tag') as integer) as n_tag,
       timezone('UTC', to_timestamp(try_cast(doc->>'$.createdAtTimestamp' as bigint) // 1000)) as created_at,
       timezone('UTC', to_timestamp(try_cast(doc->>'$.updatedAtTimestamp' as bigint) // 1000)) as updated_at
from cur
