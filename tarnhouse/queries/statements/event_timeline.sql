SELECT user_id, ts, event_id, event_type FROM IDENTIFIER(:events)
