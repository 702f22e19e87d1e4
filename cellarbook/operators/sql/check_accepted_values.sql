-- Values outside the accepted lists of the KPI definitions and the attribution lookup.
select 'kpi_definitions' as table_name, 'format' as column_name, format as value
from kpi_definitions where format is not null and format not in ('currency', 'percent', 'number')
union all
select 'kpi_definitions', 'target_direction', target_direction
from kpi_definitions where target_direction is not null and target_direction not in ('up', 'down')
union all
select 'experience_attribution', 'attribution', attribution
from experience_attribution
where attribution is not null and attribution not in ('Tasting Room', 'Club', 'Event', 'No Pay')
