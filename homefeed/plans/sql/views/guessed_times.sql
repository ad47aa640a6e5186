WITH stamps AS (
  SELECT *,
         CASE WHEN json_type(doc, '$.timestamp') IN ('BIGINT', 'UBIGINT')
              THEN try_cast(doc ->> '$.timestamp' AS BIGINT) END AS number,
         CASE WHEN regexp_full_match(doc ->> '$.timestamp',
                     '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?Z')
              THEN try_cast(rtrim(doc ->> '$.timestamp', 'Z') AS TIMESTAMP) END AS iso
  FROM decoded_messages
)
SELECT *,
       CASE WHEN number BETWEEN 0 AND 99999999999 THEN 'seconds'
            WHEN number BETWEEN 0 AND 99999999999999 THEN 'millis'
            WHEN number BETWEEN 0 AND 99999999999999999 THEN 'micros'
            WHEN iso IS NOT NULL THEN 'iso'
            ELSE 'none' END AS time_unit,
       CASE time_unit WHEN 'seconds' THEN make_timestamp(number * 1000000)
                      WHEN 'millis' THEN make_timestamp(number * 1000)
                      WHEN 'micros' THEN make_timestamp(number)
                      ELSE iso END AS sent_at,
       coalesce(sent_at > arrived_at + INTERVAL 1 MINUTE, false) AS is_ahead
FROM stamps
