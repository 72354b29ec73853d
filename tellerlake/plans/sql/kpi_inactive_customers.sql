SELECT inactive_customers FROM dashboard_kpis
