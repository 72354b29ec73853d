SELECT total_credit FROM dashboard_kpis
