SELECT * EXCLUDE (moment) FROM past_summaries WHERE moment = 'year ago'
