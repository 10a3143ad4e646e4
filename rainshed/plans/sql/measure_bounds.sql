SELECT min(suhu) AS lo, max(suhu) AS hi FROM fact_forecast_build
