"""Business reports and advanced analytics.

Each takes typed events: the gold fact table, or silver rows parsed by `plans.silver.parse_events`.
"""
