"""The Silver layer: typed, range-checked forecasts and profiles linked to villages."""
