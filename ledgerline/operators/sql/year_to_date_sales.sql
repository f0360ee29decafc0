SELECT * REPLACE (
    (SELECT sum(e.total_sales) FROM ({running_sales}) e
     WHERE year(e.month_year_combo) = year(m.month_year_combo)
       AND e.month_year_combo <= m.month_year_combo)::BIGINT AS yearly_running_total)
FROM ({running_sales}) m
