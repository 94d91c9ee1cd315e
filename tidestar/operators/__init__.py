"""General-purpose DataFrame operators used to build the loads, models and reports."""
