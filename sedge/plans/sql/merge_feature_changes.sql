WITH deciding AS (
    SELECT DISTINCT ON (feature_id) *
    FROM uk_feature_changes
    WHERE change_kind IN ('upsert', 'delete')
    ORDER BY feature_id, changed_at DESC, change_id DESC
)
SELECT feature_id, layer_name, feature, change_id, changed_at FROM deciding WHERE change_kind = 'upsert'
UNION ALL
SELECT feature_id, layer_name, feature, NULL, NULL FROM uk_features ANTI JOIN deciding USING (feature_id)
