-- The entries of all bundles by resource type.
SELECT resource_type, count(*) AS resource_count, (sum(count(*)) OVER ())::BIGINT AS total_resources
FROM bundle_resources
GROUP BY resource_type
