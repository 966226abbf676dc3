"""Reports over a mart: the ten KPIs and detailed trend, product, customer and order analyses."""
