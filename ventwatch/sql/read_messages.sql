{common}
SELECT msg_id, recv_ts, topic, payload FROM msgs
