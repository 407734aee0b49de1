SELECT 'train' AS split, * FROM ${store_rows}
UNION ALL
SELECT 'oot', * FROM ${store_rows@2024-11-25}
