"""Jobs that keep the warehouse up to date: loads, models, publishing and repairs."""
