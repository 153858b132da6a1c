"""Blending of predictions from multiple models.

All transaction-level work runs in Spark. Only tables with one row per model or model pair are collected to the driver.
"""
