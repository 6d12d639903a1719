-- over: clean_master
-- Agency first-to-last-year growth against the overall growth, flagged above a 10-point margin.
WITH years AS (
    SELECT unnest(range(min(source_fiscal_year), max(source_fiscal_year) + 1)) AS source_fiscal_year,
           min(source_fiscal_year) AS y0, max(source_fiscal_year) AS y1
    FROM master
),
agency AS (
    SELECT a.awarding_agency_name,
           coalesce(sum(m.federal_action_obligation) FILTER (WHERE m.source_fiscal_year = (SELECT min(y0) FROM years)), 0)::DOUBLE AS f,
           coalesce(sum(m.federal_action_obligation) FILTER (WHERE m.source_fiscal_year = (SELECT min(y1) FROM years)), 0)::DOUBLE AS l
    FROM (SELECT DISTINCT awarding_agency_name FROM master WHERE awarding_agency_name IS NOT NULL) a
    LEFT JOIN master m ON m.awarding_agency_name = a.awarding_agency_name
    GROUP BY a.awarding_agency_name
),
overall AS (
    SELECT CASE WHEN f > 0 THEN 100.0 * (l - f) / f END AS g
    FROM (
        SELECT coalesce(sum(federal_action_obligation) FILTER (WHERE source_fiscal_year = (SELECT min(y0) FROM years)), 0)::DOUBLE AS f,
               coalesce(sum(federal_action_obligation) FILTER (WHERE source_fiscal_year = (SELECT min(y1) FROM years)), 0)::DOUBLE AS l
        FROM master
    )
)
SELECT awarding_agency_name,
       CASE WHEN f > 0 THEN 100.0 * (l - f) / f END AS period_growth_pct,
       overall.g AS overall_growth_pct,
       CASE WHEN f > 0 THEN 100.0 * (l - f) / f END - overall.g AS gap_pp,
       coalesce(CASE WHEN f > 0 THEN 100.0 * (l - f) / f END - overall.g > 10, false) AS outpaces
FROM agency, overall
