WITH m AS (SELECT DISTINCT userId, date_trunc('month', make_timestamp(ts * 1000))::DATE AS month
           FROM play_log WHERE page = 'NextSong' AND userId <> ''),
f AS (SELECT userId, min(month) AS cohort_month FROM m GROUP BY userId),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY cohort_month),
g AS (SELECT cohort_month, cohort_size, unnest(range(0, datediff('month', cohort_month, (SELECT max(month) FROM m)) + 1)) AS k FROM s),
c AS (SELECT f.cohort_month, datediff('month', f.cohort_month, m.month) AS k, count(*) AS n FROM m JOIN f USING (userId) GROUP BY 1, 2)
SELECT g.cohort_month, g.k::INT AS months_since, g.cohort_size, coalesce(c.n, 0) AS listeners,
       coalesce(c.n, 0) / g.cohort_size AS share
FROM g LEFT JOIN c ON c.cohort_month = g.cohort_month AND c.k = g.k
