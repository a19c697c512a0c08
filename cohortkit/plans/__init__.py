"""The analysis: audience, customer-month metrics, cohorts, the A/B readout, merchants and the order ingest step."""
