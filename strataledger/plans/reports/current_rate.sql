SELECT coalesce(max(rate), 0)::DECIMAL(18, 2) AS rate FROM import_fx_quotes WHERE is_current
