"""Graph analytics, forecasts and machine learning models built on events and mentions."""
