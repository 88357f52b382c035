"""DataFrame-to-DataFrame building blocks of the targeting jobs."""
