-- One row per group element of every current customer, with its 0-based position.
with cur as (
    select id, fetched_at, doc from (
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
)
select id as customer_id,
       cast(pos as integer) as group_position,
       g->>'$.id' as group_id,
       g->>'$.title' as title,
       g->>'$.objectType' as object_type,
       g->>'$.type' as group_type,
       timezone('UTC', try_cast(g->>'$.createdAt' as timestamptz)) as created_at,
       timezone('UTC', try_cast(g->>'$.updatedAt' as timestamptz)) as updated_at
from (
    select id, unnest(doc->'$.groups[*]') as g,
           unnest(range(cast(coalesce(json_array_length(doc->'$.groups'), 0) as bigint))) as pos
    from cur
)
