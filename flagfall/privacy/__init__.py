"""Data masking and re-identification risk metrics. Zone and time together can identify a rider."""
