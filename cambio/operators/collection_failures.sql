WITH records AS (
    SELECT * FROM quote_records QUALIFY row_number() OVER (PARTITION BY seq) = 1
),
first_rows AS (
    SELECT * FROM records
    QUALIFY row_number() OVER (PARTITION BY collected_at, pair, source_ts ORDER BY seq) = 1
),
clean AS (
    SELECT seq, pair, name, bid, ask, high, low, abs_change, pct_change, source_ts, collected_at,
        CASE WHEN isnan(ask) OR isnan(bid) THEN NULL
             ELSE round_even((ask - bid) * 10000.0, 0) / 10000.0 + 0.0 END AS spread,
        CASE WHEN pct_change IS NULL OR isnan(pct_change) THEN 'estável'
             WHEN pct_change > 0.5 THEN 'alta'
             WHEN pct_change < -0.5 THEN 'baixa'
             ELSE 'estável' END AS trend
    FROM first_rows
    WHERE bid > 0 AND ask > 0 AND NOT isnan(bid) AND NOT isnan(ask)
),
conformed AS (
    SELECT seq, pair, name,
        TRY_CAST(CAST(CASE WHEN isnan(high) THEN NULL ELSE high END AS VARCHAR) AS DECIMAL(18,6)) AS high,
        TRY_CAST(CAST(CASE WHEN isnan(low) THEN NULL ELSE low END AS VARCHAR) AS DECIMAL(18,6)) AS low,
        TRY_CAST(CAST(CASE WHEN isnan(abs_change) THEN NULL ELSE abs_change END AS VARCHAR) AS DECIMAL(18,6)) AS abs_change,
        TRY_CAST(CAST(CASE WHEN isnan(pct_change) THEN NULL ELSE pct_change END AS VARCHAR) AS DECIMAL(8,4)) AS pct_change,
        TRY_CAST(CAST(CASE WHEN isnan(bid) THEN NULL ELSE bid END AS VARCHAR) AS DECIMAL(18,6)) AS bid,
        TRY_CAST(CAST(CASE WHEN isnan(ask) THEN NULL ELSE ask END AS VARCHAR) AS DECIMAL(18,6)) AS ask,
        TRY_CAST(CAST(CASE WHEN isnan(spread) THEN NULL ELSE spread END AS VARCHAR) AS DECIMAL(18,6)) AS spread,
        trend, source_ts, collected_at,
        CAST(date_trunc('month', source_ts) AS DATE) AS source_month,
        CASE WHEN pair IS NULL THEN 'null_pair'
             WHEN length(pair) > 20 THEN 'pair_too_long'
             WHEN length(name) > 100 THEN 'name_too_long'
             WHEN (high IS NOT NULL AND NOT isnan(high) AND TRY_CAST(CAST(CASE WHEN isnan(high) THEN NULL ELSE high END AS VARCHAR) AS DECIMAL(18,6)) IS NULL)
               OR (low IS NOT NULL AND NOT isnan(low) AND TRY_CAST(CAST(CASE WHEN isnan(low) THEN NULL ELSE low END AS VARCHAR) AS DECIMAL(18,6)) IS NULL)
               OR (abs_change IS NOT NULL AND NOT isnan(abs_change) AND TRY_CAST(CAST(CASE WHEN isnan(abs_change) THEN NULL ELSE abs_change END AS VARCHAR) AS DECIMAL(18,6)) IS NULL)
               OR (pct_change IS NOT NULL AND NOT isnan(pct_change) AND TRY_CAST(CAST(CASE WHEN isnan(pct_change) THEN NULL ELSE pct_change END AS VARCHAR) AS DECIMAL(8,4)) IS NULL)
               OR (bid IS NOT NULL AND NOT isnan(bid) AND TRY_CAST(CAST(CASE WHEN isnan(bid) THEN NULL ELSE bid END AS VARCHAR) AS DECIMAL(18,6)) IS NULL)
               OR (ask IS NOT NULL AND NOT isnan(ask) AND TRY_CAST(CAST(CASE WHEN isnan(ask) THEN NULL ELSE ask END AS VARCHAR) AS DECIMAL(18,6)) IS NULL)
               OR (spread IS NOT NULL AND NOT isnan(spread) AND TRY_CAST(CAST(CASE WHEN isnan(spread) THEN NULL ELSE spread END AS VARCHAR) AS DECIMAL(18,6)) IS NULL) THEN 'value_overflow'
        END AS violation
    FROM clean
)
SELECT collected_at, count(*) AS bad_rows, list_sort(list(DISTINCT violation)) AS reasons
FROM conformed WHERE violation IS NOT NULL GROUP BY collected_at
