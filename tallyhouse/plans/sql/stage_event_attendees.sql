SELECT * REPLACE (read_whole(amount) AS amount, read_whole(quantity) AS quantity) FROM event_attendees
