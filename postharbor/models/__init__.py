"""Machine learning jobs: music classification, ingest volume forecasting and topic modelling."""
