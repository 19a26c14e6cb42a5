-- The freshness record after both datasets are stamped.
SELECT meta_key, meta_value FROM dataset_meta
WHERE meta_key NOT IN ('last_updated', 'last_updated_homicides', 'last_updated_shootings')
UNION ALL
SELECT unnest(['last_updated_homicides', 'last_updated_shootings']), '2025-02-01 11:15:00'
