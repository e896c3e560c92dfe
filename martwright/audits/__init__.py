"""Audits of the data that cleaning and modelling silently resolve, repair or drop."""
