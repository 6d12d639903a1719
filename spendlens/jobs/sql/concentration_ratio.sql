-- over: clean_master
-- CR-1, CR-4 and CR-10: share of the grand net total held by the n largest agencies.
WITH totals AS (
    SELECT awarding_agency_name, coalesce(sum(federal_action_obligation), 0) AS total
    FROM master
    GROUP BY awarding_agency_name
),
named AS (
    SELECT *, row_number() OVER (ORDER BY total DESC, awarding_agency_name) AS rank
    FROM totals
    WHERE awarding_agency_name IS NOT NULL
)
SELECT CAST(n.n AS INTEGER) AS n,
       CASE WHEN g.grand <> 0 THEN 100.0 * coalesce((SELECT sum(total) FROM named r WHERE r.rank <= n.n), 0)::DOUBLE / g.grand::DOUBLE END AS cr_pct
FROM (SELECT sum(total) AS grand FROM totals) g
CROSS JOIN (SELECT unnest([1, 4, 10]) AS n) n
