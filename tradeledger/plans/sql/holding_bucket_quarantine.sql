bucket_checks AS (
    SELECT h.*,
           (SPTROH IS NOT NULL AND b.b1 IS NULL) OR (SPBYNS IS NOT NULL AND b.b2 IS NULL)
           OR (SPBYNR IS NOT NULL AND b.b3 IS NULL) OR (SPSLNS IS NOT NULL AND b.b4 IS NULL)
           OR (SPPLGE IS NOT NULL AND b.b5 IS NULL) AS bad,
           SPTROH IS NULL OR SPBYNS IS NULL OR SPBYNR IS NULL OR SPSLNS IS NULL OR SPPLGE IS NULL AS missing
    FROM holding_snapshot h,
    LATERAL (SELECT
        CASE WHEN regexp_full_match(regexp_replace(h.SPTROH, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
             THEN TRY_CAST(regexp_replace(h.SPTROH, '^\s+|\s+$', '', 'g') AS BIGINT) END AS b1,
        CASE WHEN regexp_full_match(regexp_replace(h.SPBYNS, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
             THEN TRY_CAST(regexp_replace(h.SPBYNS, '^\s+|\s+$', '', 'g') AS BIGINT) END AS b2,
        CASE WHEN regexp_full_match(regexp_replace(h.SPBYNR, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
             THEN TRY_CAST(regexp_replace(h.SPBYNR, '^\s+|\s+$', '', 'g') AS BIGINT) END AS b3,
        CASE WHEN regexp_full_match(regexp_replace(h.SPSLNS, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
             THEN TRY_CAST(regexp_replace(h.SPSLNS, '^\s+|\s+$', '', 'g') AS BIGINT) END AS b4,
        CASE WHEN regexp_full_match(regexp_replace(h.SPPLGE, '^\s+|\s+$', '', 'g'), '[+-]?[0-9]+')
             THEN TRY_CAST(regexp_replace(h.SPPLGE, '^\s+|\s+$', '', 'g') AS BIGINT) END AS b5) b
)
SELECT SPSYMB, SPDATE, SPACC, SPTROH, SPBYNS, SPBYNR, SPSLNS, SPPLGE,
       CASE WHEN SPACC IS NULL THEN 'null_account' WHEN SPSYMB IS NULL THEN 'null_symbol'
            WHEN bad THEN 'bad_bucket' WHEN missing THEN 'null_bucket' END AS reason
FROM bucket_checks
WHERE SPACC IS NULL OR SPSYMB IS NULL OR bad OR missing
