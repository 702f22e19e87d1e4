-- Repeated (payment_date, item, class_code) combinations of the export ledger.
select payment_date, item, class_code, count(*) as occurrences
from export_ledger
group by payment_date, item, class_code
having count(*) > 1
