-- One row per tag element of every current customer, with its 0-based position.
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
tags as (
    select id, unnest(range(cast(json_array_length(doc->'$.tags') as bigint))) as pos, doc
    from cur
    where json_type(doc->'$.tags') = 'ARRAY'
)
select id as customer_id,
       cast(pos as integer) as tag_position,
       doc->'$.tags'->>pos::integer->>'$.id' as tag_id,
       doc->'$.tags'->>pos::integer->>'$.title' as title,
       doc->'$.tags'->>pos::integer->>'$.objectType' as object_type,
       doc->'$.tags'->>pos::integer->>'$.type' as tag_type,
       timezone('UTC', try_cast(doc->'$.tags'->>pos::integer->>'$.createdAt' as timestamptz)) as created_at,
       timezone('UTC', try_cast(doc->'$.tags'->>pos::integer->>'$.updatedAt' as timestamptz)) as updated_at
from tags
