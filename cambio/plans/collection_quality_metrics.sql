WITH records AS (
    SELECT DISTINCT ON (seq) * FROM quote_records
), judged AS (
    SELECT collected_at,
           pair IS NULL OR length(pair) > 20 AS pair_valid,
           pair IS NULL OR pair NOT IN (SELECT symbol || '-BRL' FROM instruments) AS pair_configured,
           coalesce(length(name) > 100, false) AS name_valid,
           NOT coalesce(bid > 0 AND ask > 0 AND NOT isnan(bid) AND NOT isnan(ask), false) AS price_positive,
           coalesce(abs(pct_change) >= 9999.99995 AND NOT isnan(pct_change), false) AS change_in_range,
           source_ts IS NULL AS source_time_present,
           row_number() OVER (PARTITION BY collected_at, pair, source_ts ORDER BY seq) > 1 AS key_unique
    FROM records
), long AS (
    UNPIVOT judged ON pair_valid, pair_configured, name_valid, price_positive, change_in_range, source_time_present, key_unique
    INTO NAME rule VALUE broken
)
SELECT collected_at, rule, count(*) AS n_records, count(*) FILTER (broken) AS n_failed
FROM long GROUP BY collected_at, rule
