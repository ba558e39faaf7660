"""The gold layer: batch reports on cities, items, customers and demand."""
