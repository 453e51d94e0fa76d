-- Per change-file month: lines by status, distinct ids, and C/D lines whose id is not a current sale.
WITH ids AS (SELECT DISTINCT transaction_unique_identifier AS i FROM price_paid
             WHERE record_status = 'A' AND transaction_unique_identifier IS NOT NULL)
SELECT file_month, CAST(count(*) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE record_status = 'A') AS BIGINT) AS additions,
       CAST(count(*) FILTER (WHERE record_status = 'C') AS BIGINT) AS changes,
       CAST(count(*) FILTER (WHERE record_status = 'D') AS BIGINT) AS deletions,
       CAST(count(*) FILTER (WHERE record_status IN ('C', 'D') AND transaction_unique_identifier IS NOT NULL
                             AND transaction_unique_identifier NOT IN (SELECT i FROM ids)) AS BIGINT) AS unknown_targets,
       CAST(count(DISTINCT transaction_unique_identifier) AS BIGINT) AS ids
FROM price_changes GROUP BY file_month
