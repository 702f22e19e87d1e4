-- Exported quantities summed per paid month, item and class; NULL class is its own group.
select payment_date, item, class_code,
       cast(sum(exported_quantity) as decimal(18,5)) as exported_quantity,
       count(*) as export_count,
       max(exported_at) as last_exported_at
from export_ledger
group by payment_date, item, class_code
