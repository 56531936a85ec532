SELECT globaleventid, mention_count, avg_confidence FROM mention_totals
