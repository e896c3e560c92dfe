"""Inventory reports. The fact table's grain is product and day, so the date range bounds each window partition."""
