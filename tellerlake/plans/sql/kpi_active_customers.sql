SELECT active_customers FROM dashboard_kpis
