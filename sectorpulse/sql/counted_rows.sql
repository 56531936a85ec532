-- The sector events that have a month and a mention.
SELECT * FROM sector_rows JOIN mention_totals USING (globaleventid) WHERE month IS NOT NULL
