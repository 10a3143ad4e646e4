SELECT * FROM bronze_forecast_ingest
