"""Models for classification, hedonic pricing, forecasting, clustering and break detection."""
