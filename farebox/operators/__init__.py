"""DataFrame-to-DataFrame steps of the pipeline: cleaning, staging, marts, checks."""
