SELECT avg_age FROM dashboard_kpis
