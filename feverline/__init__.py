"""Spark jobs for estimating and forecasting disease activity from web traffic."""
