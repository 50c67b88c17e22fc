"""DataFrame operators: cleaning, joining, reports, profiles, models, forecasts."""
