-- Product-variant dimension with case size, unit of measure and case price.
with pcur as (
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
),
dim as (
    select v->>'$.id' as variant_id,
           id as product_id,
           v->>'$.sku' as sku,
           doc->>'$.title' as product_title,
           doc->>'$.type' as product_type,
           doc->'$.wine'->>'$.type' as wine_type,
           doc->'$.wine'->>'$.varietal' as varietal,
           try_cast(doc->'$.wine'->>'$.vintage' as integer) as vintage,
           try_cast(v->>'$.volumeInML' as integer) as volume_ml,
           try_cast(v->>'$.price' as bigint) as price_cents,
           try_cast(v->>'$.costOfGood' as bigint) as cog_cents,
           coalesce(cs.units_per_case,
                    case when doc->>'$.type' = 'Wine' and try_cast(v->>'$.volumeInML' as integer) = 750 then 12
                         when doc->>'$.type' = 'Wine' and try_cast(v->>'$.volumeInML' as integer) = 1500 then 6
                         else 1 end) as case_size
    from (select id, doc, unnest(doc->'$.variants[*]') as v from pcur)
    left join case_sizes cs on cs.sku = v->>'$.sku'
)
select variant_id, product_id, sku, product_title, product_type, wine_type, varietal, vintage, volume_ml,
       cast(price_cents as decimal(18,0)) / 100 as price,
       cast(cog_cents as decimal(18,0)) / 100 as cost_of_good,
       cast(case_size as integer) as case_size,
       case when case_size = 1 then 'EA' else 'CS' end as unit,
       cast(case_size * price_cents as decimal(18,0)) / 100 as extrapolated_price
from dim
