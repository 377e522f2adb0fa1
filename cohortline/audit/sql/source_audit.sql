-- The verdict of every check.
-- uses: audit_keys, audit_references, audit_domains, audit_snapshot_rules, audit_predictions
-- uses: audit_reservation_amounts
SELECT check_name, coalesce(found, 0)::BIGINT AS violations, violations = 0 AS passed
FROM (
    SELECT 'presence' AS check_name, count(*) AS found FROM audit_keys WHERE row_count = 0
    UNION ALL SELECT 'keys', sum(null_key_rows + surplus_rows) FROM audit_keys
    UNION ALL SELECT 'references', sum(null_rows + orphan_rows) FROM audit_references
    UNION ALL SELECT 'domains', sum(row_count) FROM audit_domains
    UNION ALL SELECT 'snapshot_rules', count(*) FROM audit_snapshot_rules
    UNION ALL SELECT 'predictions', count(*) FROM audit_predictions
    UNION ALL SELECT 'reservation_amounts', count(*) FROM audit_reservation_amounts
)
