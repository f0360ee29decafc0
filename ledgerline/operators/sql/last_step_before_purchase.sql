SELECT event_id, user_id, ts AS purchase_ts, step.event_id AS step_event_id, step.event_type AS step_type, step.ts AS step_ts
FROM (
    SELECT p.event_id, p.user_id, p.ts, (
        SELECT max(struct_pack(ts := s.ts, event_id := s.event_id, event_type := s.event_type))
        FROM events s
        WHERE s.user_id = p.user_id AND s.ts < p.ts AND s.event_type <> 'purchase') AS step
    FROM events p
    WHERE p.event_type = 'purchase') found
