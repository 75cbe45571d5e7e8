"""ML models. Training runs as aggregations, so only parameters are collected to the driver."""
