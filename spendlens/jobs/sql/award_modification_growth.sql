-- over: clean_master
-- Per award: base (modification 0) and later-modification net obligations, ranked by the latter.
SELECT CAST(row_number() OVER (ORDER BY modification_obligation DESC, contract_award_unique_key) AS BIGINT) AS rank,
       contract_award_unique_key, base_obligation, modification_obligation,
       modification_rows, modification_count,
       CASE WHEN base_obligation > 0
            THEN 100.0 * CAST(modification_obligation AS DOUBLE) / CAST(base_obligation AS DOUBLE) END
           AS modification_growth_pct
FROM (
    SELECT contract_award_unique_key,
           CAST(coalesce(sum(CASE WHEN modification_number = '0' THEN federal_action_obligation END), 0)
                AS DECIMAL(30,2)) AS base_obligation,
           CAST(coalesce(sum(CASE WHEN modification_number <> '0' THEN federal_action_obligation END), 0)
                AS DECIMAL(30,2)) AS modification_obligation,
           CAST(count(*) FILTER (WHERE modification_number <> '0') AS BIGINT) AS modification_rows,
           CAST(count(DISTINCT CASE WHEN modification_number <> '0' THEN modification_number END) AS BIGINT)
               AS modification_count
    FROM master
    WHERE contract_award_unique_key IS NOT NULL
    GROUP BY contract_award_unique_key
)
