-- Per journal: range, duplicate writes, gaps, events left at or before the latest snapshot.
WITH per AS (SELECT persistence_id, sequence_nr, count(*) AS n FROM journal_events GROUP BY 1, 2),
snap AS (SELECT persistence_id, max(sequence_nr) AS s FROM account_snapshots GROUP BY 1),
st AS (SELECT p.persistence_id, min(p.sequence_nr) AS first_seq, max(p.sequence_nr) AS last_seq,
              sum(p.n) AS n_rows, count(*) AS nd, any_value(snap.s) AS snapshot_seq,
              count(*) FILTER (WHERE p.sequence_nr <= snap.s) AS n_undeleted
       FROM per p LEFT JOIN snap USING (persistence_id)
       GROUP BY p.persistence_id)
SELECT persistence_id, first_seq, last_seq, CAST(n_rows AS BIGINT) AS n_rows,
       CAST(n_rows - nd AS BIGINT) AS n_duplicates, last_seq - first_seq + 1 - nd AS n_missing,
       snapshot_seq, n_undeleted,
       first_seq = 1 OR EXISTS (SELECT 1 FROM account_snapshots a
                                WHERE a.persistence_id = st.persistence_id
                                  AND a.sequence_nr = st.first_seq - 1) AS anchored
FROM st
