"""Feature encoding, clustering, regression and model selection, run as Spark jobs."""
