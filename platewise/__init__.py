"""platewise: food-ordering analytics on Spark."""
