-- Current customers with a no-charge guest type, mapped by full name to a ledger class and account.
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
named as (
    select id as customer_id,
           trim(concat_ws(' ', doc->>'$.firstName', doc->>'$.lastName')) as full_name,
           doc->'$.metaData'->>'$."no-charge-guest-type"' as no_charge_guest_type
    from cur
)
select n.customer_id, n.full_name, n.no_charge_guest_type, m.no_charge_class, m.no_charge_gl
from named n
left join charge_account_map m on m.no_charge_account = n.full_name
where n.no_charge_guest_type is not null and n.no_charge_guest_type <> ''
