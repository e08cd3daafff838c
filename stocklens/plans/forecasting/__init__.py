"""Demand and delivery forecasts with out-of-sample backtests."""
