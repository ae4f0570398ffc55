SELECT *,
       year(reserve_datetime)::INTEGER AS made_year,
       month(reserve_datetime)::INTEGER AS made_month,
       dayofyear(reserve_datetime)::INTEGER AS made_doy,
       (isodow(reserve_datetime) - 1)::INTEGER AS made_dow,
       hour(reserve_datetime)::INTEGER AS made_hour,
       year(visit_datetime)::INTEGER AS visit_year,
       month(visit_datetime)::INTEGER AS visit_month,
       dayofyear(visit_datetime)::INTEGER AS visit_doy,
       (isodow(visit_datetime) - 1)::INTEGER AS visit_dow,
       hour(visit_datetime)::INTEGER AS visit_hour,
       CASE WHEN source = 'hpg' THEN weekofyear(visit_datetime)::INTEGER END AS visit_week
FROM all_bookings
