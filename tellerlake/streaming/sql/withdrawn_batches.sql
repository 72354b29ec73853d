SELECT feed, batch_date FROM reject_rate_alerts WHERE alert
