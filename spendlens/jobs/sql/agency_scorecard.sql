-- over: clean_master
-- uses: agency_share, growth_vs_overall, multi_year_trend, spending_volatility, sharp_changes, high_spend_high_growth, review_priority
-- One row per agency joining its total, share, rise, growth, trend, volatility, sharp years, flag and priority.
WITH ends AS (
    SELECT a.awarding_agency_name,
           CAST(coalesce(sum(m.federal_action_obligation) FILTER (WHERE m.source_fiscal_year = (SELECT min(source_fiscal_year) FROM master)), 0) AS DECIMAL(30,2)) AS first_total,
           CAST(coalesce(sum(m.federal_action_obligation) FILTER (WHERE m.source_fiscal_year = (SELECT max(source_fiscal_year) FROM master)), 0) AS DECIMAL(30,2)) AS last_total
    FROM (SELECT DISTINCT awarding_agency_name FROM master WHERE awarding_agency_name IS NOT NULL) a
    LEFT JOIN master m ON m.awarding_agency_name = a.awarding_agency_name
    GROUP BY a.awarding_agency_name
),
sharp AS (
    SELECT awarding_agency_name, count(*) AS sharp_years FROM sharp_changes GROUP BY awarding_agency_name
)
SELECT e.awarding_agency_name, s.total_obligation, s.share_pct,
       CAST(e.last_total - e.first_total AS DECIMAL(31,2)) AS increase,
       g.period_growth_pct, g.outpaces, t.cagr_pct, t.slope, v.volatility_pp,
       coalesce(sh.sharp_years, 0) AS sharp_years, h.flagged, p.priority_score, p.priority_rank
FROM ends e
LEFT JOIN agency_share s USING (awarding_agency_name)
LEFT JOIN growth_vs_overall g USING (awarding_agency_name)
LEFT JOIN multi_year_trend t USING (awarding_agency_name)
LEFT JOIN spending_volatility v USING (awarding_agency_name)
LEFT JOIN sharp sh USING (awarding_agency_name)
LEFT JOIN high_spend_high_growth h USING (awarding_agency_name)
LEFT JOIN review_priority p USING (awarding_agency_name)
