"""Jobs of the workload: burn, generation, availability, feeds, history, features, models, forecasts."""
