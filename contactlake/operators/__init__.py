"""DataFrame-to-DataFrame operators: enrichment, summaries, reports and checks."""
