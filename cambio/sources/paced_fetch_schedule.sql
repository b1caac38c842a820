WITH RECURSIVE ranked AS (
    SELECT request_id, collected_at, row_number() OVER (ORDER BY collected_at, request_id) AS place
    FROM fetch_requests WHERE source = 'market'
), started AS (
    SELECT request_id, collected_at, place, collected_at AS start_at FROM ranked WHERE place = 1
    UNION ALL
    SELECT r.request_id, r.collected_at, r.place, greatest(r.collected_at, s.start_at + INTERVAL 6 SECOND)
    FROM ranked r JOIN started s ON r.place = s.place + 1
)
SELECT request_id, 'market' AS source, start_at, CAST(epoch(start_at - collected_at) AS DOUBLE) AS delay_s FROM started
UNION ALL
SELECT request_id, source, collected_at, 0.0 FROM fetch_requests WHERE source <> 'market'
