-- Cards held under more than one holder variant in the cleaned layer.
WITH variants AS (SELECT cc_num, first, last, gender, state, count(*) AS n FROM silver GROUP BY ALL)
SELECT cc_num, count(*) AS holder_variants, CAST(sum(n) AS BIGINT) AS total_transactions,
       coalesce(string_agg(DISTINCT state, ',' ORDER BY state), '') AS states
FROM variants GROUP BY cc_num HAVING count(*) > 1
