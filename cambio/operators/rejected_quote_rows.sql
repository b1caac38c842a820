WITH records AS (
    SELECT * FROM quote_records QUALIFY row_number() OVER (PARTITION BY seq) = 1
),
first_rows AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY collected_at, pair, source_ts ORDER BY seq) = 1
),
tagged AS (
    SELECT seq, pair, collected_at, bid, ask,
        row_number() OVER (PARTITION BY collected_at, pair, source_ts ORDER BY seq) AS rn
    FROM records
)
SELECT seq, pair, collected_at,
    CASE WHEN rn > 1 THEN 'duplicate'
         WHEN bid IS NULL OR isnan(bid) OR bid <= 0 THEN 'bad_bid'
         ELSE 'bad_ask' END AS reason
FROM tagged
WHERE rn > 1 OR bid IS NULL OR isnan(bid) OR bid <= 0 OR ask IS NULL OR isnan(ask) OR ask <= 0
