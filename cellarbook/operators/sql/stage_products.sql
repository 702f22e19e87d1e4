-- Current product documents typed into one row each, with department and wine attributes.
with cur as (
    select id, fetched_at, doc from (
        select id, fetched_at, position,
               case when json_valid(data) and json_type(data) = 'OBJECT' then data::json end as doc
        from product_feed
    )
    where id is not null and id not in ('', 'None') and doc is not null
    qualify row_number() over (
        partition by id
        order by fetched_at desc, position desc,
                 (try_cast(doc->>'$.updatedAt' as timestamptz)) is null desc,
                 try_cast(doc->>'$.updatedAt' as timestamptz) desc) = 1
)
select id as product_id,
       doc->>'$.title' as title,
       doc->>'$.type' as product_type,
       doc->>'$.slug' as slug,
       doc->>'$.webStatus' as web_status,
       doc->>'$.adminStatus' as admin_status,
       doc->'$.department'->>'$.title' as department_title,
       doc->'$.wine'->>'$.type' as wine_type,
       doc->'$.wine'->>'$.varietal' as varietal,
       try_cast(doc->'$.wine'->>'$.vintage' as integer) as vintage,
       try_cast(doc->'$.wine'->>'$.alcoholPercentage' as decimal(5,2)) as alcohol_pct,
       timezone('America/Los_Angeles', try_cast(doc->>'$.createdAt' as timestamptz)) as created_at,
       timezone('America/Los_Angeles', try_cast(doc->>'$.updatedAt' as timestamptz)) as updated_at,
       fetched_at as load_ts
from cur
