-- uses: features_by_export
SELECT * EXCLUDE (export) FROM features_by_export WHERE export = 'first'
