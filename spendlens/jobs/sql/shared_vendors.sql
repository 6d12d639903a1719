-- over: clean_master
WITH held AS (
    SELECT DISTINCT source_fiscal_year, awarding_agency_name AS agency, recipient_name AS vendor
    FROM master WHERE awarding_agency_name IS NOT NULL AND recipient_name IS NOT NULL
),
sets AS (
    SELECT source_fiscal_year, agency, list(vendor) AS vendors FROM held WHERE source_fiscal_year IS NOT NULL GROUP BY ALL
    UNION ALL
    SELECT NULL, agency, list(DISTINCT vendor) FROM held GROUP BY agency
)
SELECT a.source_fiscal_year, a.agency AS agency_a, b.agency AS agency_b, len(a.vendors) AS vendors_a, len(b.vendors) AS vendors_b,
    len(list_intersect(a.vendors, b.vendors)) AS shared_vendors,
    100.0 * len(list_intersect(a.vendors, b.vendors)) / least(len(a.vendors), len(b.vendors)) AS shared_pct
FROM sets a JOIN sets b ON a.source_fiscal_year IS NOT DISTINCT FROM b.source_fiscal_year AND a.agency < b.agency
