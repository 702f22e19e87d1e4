-- One row per variant element of every current product, cents left null when absent.
with cur as (
    select id, doc from (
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
select v->>'$.id' as variant_id,
       id as product_id,
       v->>'$.title' as title,
       v->>'$.sku' as sku,
       try_cast(v->>'$.volumeInML' as integer) as volume_ml,
       try_cast(v->>'$.price' as bigint) as price,
       try_cast(v->>'$.costOfGood' as bigint) as cost_of_good,
       try_cast(v->>'$.comparePrice' as bigint) as compare_price,
       try_cast(v->>'$.bottleDeposit' as bigint) as bottle_deposit,
       timezone('America/Los_Angeles', try_cast(doc->>'$.createdAt' as timestamptz)) as product_created_at,
       timezone('America/Los_Angeles', try_cast(doc->>'$.updatedAt' as timestamptz)) as product_updated_at
from (select id, doc, unnest(doc->'$.variants[*]') as v from cur)
