SELECT * FROM sl_aggregates_export
