-- Per request: IDs wanted and issued, and ID batches expected, issued and missing.
WITH b AS (SELECT request_id, batch_no, count(*) AS n FROM issued_ids GROUP BY 1, 2),
g AS (SELECT request_id, sum(n) AS n_issued, count(*) AS batches_issued FROM b GROUP BY 1),
r AS (SELECT request_id, entity_type, CAST(greatest(n, 0) AS INTEGER) AS wanted FROM id_requests)
SELECT r.request_id, r.entity_type, r.wanted, CAST(coalesce(g.n_issued, 0) AS BIGINT) AS n_issued,
       CAST(ceil(r.wanted / 8.0) AS BIGINT) AS batches_expected,
       coalesce(g.batches_issued, 0) AS batches_issued,
       CAST(ceil(r.wanted / 8.0) AS BIGINT) - coalesce(g.batches_issued, 0) AS batches_missing,
       coalesce(g.n_issued, 0) < r.wanted AS short
FROM r LEFT JOIN g USING (request_id)
