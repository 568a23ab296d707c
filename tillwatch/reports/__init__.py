"""Reports on fraud and behaviour measures, for analysis and model input monitoring."""
