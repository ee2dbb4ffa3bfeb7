SELECT *, 0::BIGINT AS superseded_after FROM silver_merge_stream
