"""Statistical models over the ledger: forecasting, segmentation, outlier detection and product inference."""
