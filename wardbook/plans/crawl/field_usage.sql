-- with: page_elements
-- How often each top-level key of the ads came with each JSON type.
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    CASE WHEN field_name IN (SELECT column_name FROM (DESCRIBE raw_listings)) THEN 'kept'
        WHEN field_name IN (
            'ad_labels', 'avatar', 'escrow_can_deposit', 'image', 'label_campaigns', 'params', 'protection_entitlement',
            'pty_characteristics', 'pty_jupiter', 'special_display_images', 'videos', 'webp_image', 'zero_deposit'
        ) THEN 'skipped'
        ELSE 'unknown' END AS field_status,
    count(*) AS ads, count(DISTINCT page_id) AS pages, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (
    SELECT page_id, ad_position, fetched_at, member.key AS field_name, arg_max(member.type, member.id) AS kind
    FROM page_elements, json_each(ad) AS member
    WHERE is_object
    GROUP BY ALL
)
GROUP BY 1, 2, 3
