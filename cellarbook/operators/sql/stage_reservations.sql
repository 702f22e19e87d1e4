-- Current reservations typed into one row each: experience, pricing, diner and array lengths.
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
)
select try_cast(doc->>'$.id' as bigint) as reservation_id,
       try_cast(substr(doc->>'$.dateTime', 1, 19) as timestamp) as reservation_datetime,
       try_cast(doc->>'$.partySize' as integer) as party_size,
       doc->>'$.partyState' as party_state,
       try_cast(doc->'$.experience'->>'$.id' as integer) as experience_id,
       doc->'$.experience'->>'$.name' as experience_name,
       try_cast(doc->'$.experience'->>'$.amountCents' as bigint) as experience_amount,
       try_cast(doc->>'$.subtotalCents' as bigint) as subtotal,
       try_cast(doc->>'$.taxCents' as bigint) as tax,
       try_cast(doc->>'$.totalPriceCents' as bigint) as total_price,
       try_cast(doc->>'$.netAmountPaidCents' as bigint) as net_amount_paid,
       try_cast(doc->'$.dinerPatron'->>'$.id' as bigint) as diner_id,
       doc->'$.dinerPatron'->>'$.email' as diner_email,
       doc->'$.dinerPatron'->>'$.firstName' as diner_first_name,
       doc->'$.dinerPatron'->>'$.lastName' as diner_last_name,
       cast(json_array_length(doc->'$.payment') as integer) as n_payment,
       cast(json_array_length(doc->'$.keyValue') as integer) as n_key_value,
       cast(json_array_length(doc->'$.note') as integer) as n_note,
       try_cast(doc->'$.payment[0]'->>'$.tockFeeCents' as bigint) as first_payment_platform_fee,
       try_cast(doc->'$.payment[0]'->>'$.processorFeeCents' as bigint) as first_payment_processor_fee,
       doc->'$.keyValue[0]'->>'$.attribute' as first_key,
       doc->'$.keyValue[0]'->>'$.attributeValue' as first_value,
       timezone('UTC', to_timestamp(try_cast(doc->>'$.createdTimestamp' as bigint) // 1000)) as created_at
from cur
