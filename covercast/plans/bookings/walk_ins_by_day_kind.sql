SELECT air_store_id, day_kind, count(*) AS days,
       sum(visitors)::BIGINT AS visitors, sum(booked)::BIGINT AS booked,
       sum(greatest(visitors - booked, 0))::BIGINT AS walk_ins,
       sum(greatest(booked - visitors, 0))::BIGINT AS unfulfilled
FROM booked_days JOIN day_kinds USING (visit_date)
GROUP BY ALL
