"""The star schema: staging views, dimensions, facts and marts."""
