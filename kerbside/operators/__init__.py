"""DataFrame operators: sequencing, feeds, reporting, sampling, worklists,
enrichment, photos, graphs and data-quality checks."""
