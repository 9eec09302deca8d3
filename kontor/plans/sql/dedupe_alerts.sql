-- Alerts that are not re-posts (same non-empty text within 5 s of a smaller id), with re-posts absorbed.
WITH m AS (SELECT a.alert_id, min(b.alert_id) AS first_id
           FROM alerts a JOIN alerts b
             ON a.msg = b.msg AND a.msg <> '' AND b.alert_id < a.alert_id
            AND abs(epoch_us(a.ts) - epoch_us(b.ts)) <= 5000000
           GROUP BY a.alert_id)
SELECT a.alert_id, a.ts, a.msg,
       (SELECT count(*) FROM m WHERE m.first_id = a.alert_id) AS n_reposts
FROM alerts a
WHERE a.alert_id NOT IN (SELECT alert_id FROM m)
