-- Feed messages that are not a retry of an earlier delivery within an hour.
SELECT m.message_id, m.arrival_time, m.value FROM pass_messages m
WHERE NOT EXISTS (SELECT 1 FROM pass_messages e
                  WHERE e.value = m.value AND e.message_id < m.message_id
                    AND abs(epoch(m.arrival_time) - epoch(e.arrival_time)) <= 3600)
