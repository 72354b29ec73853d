SELECT total_customers FROM dashboard_kpis
