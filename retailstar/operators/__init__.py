"""DataFrame-in, DataFrame-out operators: cleaning, warehouse, quality, KPIs, forecasting, reports."""
