WITH typed AS (
    SELECT l AS raw, l_orderkey, l_partkey, l_suppkey,
        TRY_CAST(l.l_linenumber AS SMALLINT) AS l_linenumber,
        TRY_CAST(l.l_quantity::VARCHAR AS DECIMAL(19, 4)) AS l_quantity,
        TRY_CAST(l.l_extendedprice::VARCHAR AS DECIMAL(19, 4)) AS l_extendedprice,
        TRY_CAST(l.l_discount::VARCHAR AS DECIMAL(10, 4)) AS l_discount,
        TRY_CAST(l.l_tax::VARCHAR AS DECIMAL(10, 4)) AS l_tax,
        left(l.l_returnflag, 1) AS l_returnflag,
        left(l.l_linestatus, 1) AS l_linestatus,
        l.l_shipdate::DATE AS l_shipdate
    FROM lineitem l
)
SELECT * EXCLUDE (raw),
    (raw.l_linenumber IS NOT NULL AND l_linenumber IS NULL)::INTEGER
    + (raw.l_quantity IS NOT NULL AND l_quantity IS NULL)::INTEGER
    + (raw.l_extendedprice IS NOT NULL AND l_extendedprice IS NULL)::INTEGER
    + (raw.l_discount IS NOT NULL AND l_discount IS NULL)::INTEGER
    + (raw.l_tax IS NOT NULL AND l_tax IS NULL)::INTEGER AS failed_casts
FROM typed
