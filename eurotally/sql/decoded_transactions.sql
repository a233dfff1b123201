-- Valid and rejected transaction records, one row per (topic, partition, offset),
-- with the first failing rule as reason (NULL when valid). DuckDB dialect.
WITH distinct_records AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", "key", "value",
           CASE WHEN json_valid("value") THEN "value" END AS j
    FROM tx_records
), members AS (
    SELECT *,
        CASE WHEN topic = 'Credits_Topic' THEN 'credit'
             WHEN topic = 'Payments_topic' THEN 'payment' END AS kind,
        CASE WHEN regexp_full_match("key", '-?[0-9]+') THEN TRY_CAST("key" AS BIGINT) END AS client_id,
        coalesce(json_type(j) = 'OBJECT', false) AS is_object,
        json_extract_string(j, '$.Counter') AS counter_t,
        json_extract_string(j, '$.Value') AS value_t,
        json_extract_string(j, '$.Currency') AS currency_t,
        json_extract_string(j, '$.Rate') AS rate_t,
        json_extract_string(j, '$.Manager') AS manager_t
    FROM distinct_records
), typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(counter_t, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN TRY_CAST(TRY_CAST(trim(counter_t) AS DOUBLE) AS BIGINT) END AS counter_i,
        CASE WHEN regexp_full_match(counter_t, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN TRY_CAST(trim(counter_t) AS DOUBLE) END AS counter_d,
        CASE WHEN regexp_full_match(value_t, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN TRY_CAST(trim(value_t) AS DOUBLE) END AS value_d,
        CASE WHEN regexp_full_match(rate_t, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN TRY_CAST(trim(rate_t) AS DOUBLE) END AS rate_d,
        CASE WHEN regexp_full_match(manager_t, '\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*')
             THEN TRY_CAST(trim(manager_t) AS DOUBLE) END AS manager_d
    FROM members
), checked AS (
    SELECT *,
        CASE
            WHEN kind IS NULL THEN 'bad_topic'
            WHEN "key" IS NOT NULL AND client_id IS NULL THEN 'bad_key'
            WHEN "value" IS NULL AND kind = 'payment' THEN 'null_body'
            WHEN "value" IS NULL THEN NULL
            WHEN NOT is_object THEN 'bad_json'
            WHEN counter_t IS NULL OR value_t IS NULL OR currency_t IS NULL OR rate_t IS NULL
                 OR (kind = 'payment' AND manager_t IS NULL) THEN 'missing_field'
            WHEN counter_d IS NULL OR counter_d <> floor(counter_d) OR value_d IS NULL OR rate_d IS NULL
                 OR (manager_t IS NOT NULL AND (manager_d IS NULL OR manager_d <> floor(manager_d)))
                THEN 'bad_number'
            WHEN currency_t IS DISTINCT FROM 'Euro' AND rate_d = 0 THEN 'zero_rate'
        END AS reason
    FROM typed
)
SELECT topic, "partition", "offset", "timestamp" AS ts,
       CASE WHEN reason IS NULL THEN kind END AS kind,
       CASE WHEN reason IS NULL THEN client_id END AS client_id,
       CASE WHEN reason IS NULL AND manager_t IS NOT NULL THEN CAST(manager_d AS BIGINT) END AS manager_id,
       CASE WHEN reason IS NULL AND "value" IS NOT NULL THEN counter_i END AS counter,
       CASE WHEN reason IS NULL THEN (CASE WHEN "value" IS NULL THEN 0.0 ELSE value_d END) END AS "value",
       CASE WHEN reason IS NULL THEN (CASE WHEN "value" IS NULL THEN 'Euro' ELSE currency_t END) END AS currency,
       CASE WHEN reason IS NULL AND "value" IS NOT NULL THEN rate_d END AS rate,
       CASE WHEN reason IS NULL THEN
            (CASE WHEN "value" IS NULL THEN 0.0
                  WHEN currency_t = 'Euro' THEN value_d
                  ELSE value_d / rate_d END) END AS eur,
       reason
FROM checked
