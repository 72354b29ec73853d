SELECT total_debit FROM dashboard_kpis
