"""The star schema: the forecast fact table and its village, weather and time dimensions."""
