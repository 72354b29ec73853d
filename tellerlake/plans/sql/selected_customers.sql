-- Each saved filter setting with the summary rows that it shows.
SELECT selection_id, c.*
FROM dashboard_selections s JOIN customer_summary c
  ON coalesce(s.gender = c.gender, true) AND coalesce(s.name = c.name, true) AND coalesce(s.status = c.status, true)
 AND coalesce(s.risk_segment = c.risk_segment, true) AND coalesce(s.income_range = c.income_range, true)
 AND coalesce(s.city = c.city, true)
