{common}, m AS (SELECT msg_id, topic, string_split(topic, '/') AS tl FROM msgs),
f AS (SELECT filter_id, string_split(topic_filter, '/') AS fl FROM subscriptions)
SELECT m.msg_id, f.filter_id, m.topic
FROM m JOIN f ON len(m.tl) = len(f.fl)
WHERE list_bool_and(list_transform(range(1, len(f.fl) + 1),
                                   lambda i: f.fl[i] = '+' OR f.fl[i] = m.tl[i]))
