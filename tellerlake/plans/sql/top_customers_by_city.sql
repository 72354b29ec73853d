SELECT town AS city, (row_number() OVER (PARTITION BY town ORDER BY total_credit DESC, customer_id))::INT AS city_rank,
       customer_id, name, total_credit,
       total_credit / nullif(sum(total_credit::DECIMAL(28, 2)) OVER (PARTITION BY town), 0)::DOUBLE AS credit_share
FROM (SELECT *, trim(city, ' ') AS town FROM customer_summary)
QUALIFY city_rank <= 10
