SELECT * FROM sl_aggregates_export WHERE transaction_reversal_flag IS NULL OR transaction_reversal_flag NOT IN ('0', '1')
