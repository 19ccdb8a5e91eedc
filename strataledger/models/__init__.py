"""Predictive models on ledger data: projections, risk scores, forecasts, segments and attributions."""
