"""Tillbook: cleaning, loading and analysis of a retail chain's weekly data on Apache Spark."""
