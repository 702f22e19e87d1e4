-- Row, id and exact-repeat counts of the six landed feeds.
select 'order_feed' as feed, count(*) as total_rows, count(distinct id) as distinct_ids,
       count(*) - count(distinct id) as duplicate_rows,
       (select count(*) from (select id from order_feed where id is not null group by id having count(*) > 1)) as ids_repeated,
       count(*) - (select count(*) from (select distinct * from order_feed)) as exact_repeats
from order_feed
union all
select 'customer_feed', count(*), count(distinct id), count(*) - count(distinct id),
       (select count(*) from (select id from customer_feed where id is not null group by id having count(*) > 1)),
       count(*) - (select count(*) from (select distinct * from customer_feed))
from customer_feed
union all
select 'membership_feed', count(*), count(distinct id), count(*) - count(distinct id),
       (select count(*) from (select id from membership_feed where id is not null group by id having count(*) > 1)),
       count(*) - (select count(*) from (select distinct * from membership_feed))
from membership_feed
union all
select 'product_feed', count(*), count(distinct id), count(*) - count(distinct id),
       (select count(*) from (select id from product_feed where id is not null group by id having count(*) > 1)),
       count(*) - (select count(*) from (select distinct * from product_feed))
from product_feed
union all
select 'guest_feed', count(*), count(distinct id), count(*) - count(distinct id),
       (select count(*) from (select id from guest_feed where id is not null group by id having count(*) > 1)),
       count(*) - (select count(*) from (select distinct * from guest_feed))
from guest_feed
union all
select 'reservation_feed', count(*), count(distinct id), count(*) - count(distinct id),
       (select count(*) from (select id from reservation_feed where id is not null group by id having count(*) > 1)),
       count(*) - (select count(*) from (select distinct * from reservation_feed))
from reservation_feed
