-- over: clean_master
WITH split AS (
    SELECT awarding_agency_name, source_fiscal_year, coalesce(federal_action_obligation, 0) AS amount,
        unnest(['awarding_sub_agency_name', 'recipient_name', 'product_or_service_code', 'award_type']) AS dimension,
        unnest([awarding_sub_agency_name, recipient_name, product_or_service_code, award_type]) AS dimension_value
    FROM master WHERE awarding_agency_name IS NOT NULL
),
years AS (
    SELECT unnest(range(min(source_fiscal_year) + 1, max(source_fiscal_year) + 1))::INTEGER AS year FROM master
),
changes AS (
    SELECT awarding_agency_name, year, dimension, dimension_value,
        coalesce(sum(amount) FILTER (source_fiscal_year = year - 1), 0) AS before_obligation,
        coalesce(sum(amount) FILTER (source_fiscal_year = year), 0) AS after_obligation
    FROM split JOIN years ON source_fiscal_year IN (year - 1, year)
    GROUP BY ALL
)
SELECT awarding_agency_name, year AS source_fiscal_year, dimension, dimension_value, before_obligation, after_obligation,
    after_obligation - before_obligation AS change,
    100.0 * (after_obligation - before_obligation)::DOUBLE
        / nullif(sum(after_obligation - before_obligation) OVER (PARTITION BY awarding_agency_name, year, dimension), 0)::DOUBLE
        AS contribution_pct,
    row_number() OVER (
        PARTITION BY awarding_agency_name, year, dimension
        ORDER BY abs(after_obligation - before_obligation) DESC, dimension_value ASC NULLS LAST
    ) AS driver_rank
FROM changes
