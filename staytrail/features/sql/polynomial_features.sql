-- uses: encode_features
SELECT user_pseudo_id, feature AS left_feature, '' AS right_feature, value FROM encode_features
UNION ALL
SELECT user_pseudo_id, one.feature, other.feature, one.value * other.value
FROM encode_features AS one
JOIN encode_features AS other USING (user_pseudo_id)
WHERE one.feature_index <= other.feature_index
